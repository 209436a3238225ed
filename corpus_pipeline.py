"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables, and
processes the full output of the previous stage. All stages except the last return a subset of the
rows of ``docs`` with the schema unchanged, including any extra columns. Empty input produces empty
output. No stage truncates text, regardless of its length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.exact_dedup import drop_exact_duplicates
from rowferry.llm.language import fit_language_model
from rowferry.llm.near_dedup import drop_near_duplicates
from rowferry.llm.packing import pack_documents
from rowferry.llm.quality import fit_quality_model
from rowferry.llm.queries import MIN_QUALITY, read_table
from rowferry.llm.tokenizing import load_vocabulary
from rowferry.sources.files import ensure_min_partitions
from rowferry.sources.scratch import create_scratch_folder, scratch_scope

MIN_LANGUAGE_SHARE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are at least half in one language, using a model trained on rows with a ``lang``.

    Null texts and texts without letters are dropped. A document's own ``lang`` may be null or wrong. If no
    row has one, there is no training data and every text with a letter is kept. An even split between two
    languages passes the filter, and duplicate rows are kept or dropped together.
    """
    docs = ensure_min_partitions(docs)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(model.identify()["score"] >= MIN_LANGUAGE_SHARE)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold, using a classifier trained on the ``labels`` table.

    Null texts are scored as empty strings. If no document has a label, all are kept. The threshold is
    inclusive, and duplicate rows are kept or dropped together.
    """
    docs = ensure_min_partitions(docs)
    return docs.filter(
        fit_quality_model(docs, read_table(spark, sf_dir, "labels")).score()
        >= MIN_QUALITY
    )


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Texts without words and rows with a null id never match and are kept. Rows that share an id are kept or
    dropped together, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(ensure_min_partitions(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk with its token ids and their checksum.

    A null or empty text yields only the end-of-document token. Duplicate rows are packed separately, and
    ties in the curve ordering are broken by id.
    """
    chunks_df = pack_documents(
        ensure_min_partitions(docs),
        load_vocabulary(spark, "word_bpe_49k.json"),
        end_id=2,
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_identified),
    ("quality_classifier", keep_good),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_dissimilar),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared scratch folder.

    A stage's intermediate data is deleted as soon as its output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        path = create_scratch_folder(spark, stage_name).path
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
