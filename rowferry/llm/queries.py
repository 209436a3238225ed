"""Queries that run each corpus operator on a directory of Parquet tables, reducing outputs to checksums."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.bpe import BytePairCodec
from rowferry.llm.clustering import cluster_vectors
from rowferry.llm.exact_dedup import find_exact_duplicates
from rowferry.llm.filter_audit import audit_filters
from rowferry.llm.language import fit_language_model
from rowferry.llm.licenses import scan_licenses
from rowferry.llm.minhash import SimilarityConfig
from rowferry.llm.near_dedup import find_near_duplicates
from rowferry.llm.packing import pack_documents
from rowferry.llm.quality import fit_quality_model
from rowferry.llm.search import quantize_vector, top_inner_products
from rowferry.llm.sharding import assign_shards
from rowferry.llm.token_store import read_tokens, write_tokens
from rowferry.llm.tokenizing import load_vocabulary
from rowferry.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_keywords,
)
from rowferry.sources.files import ensure_min_partitions
from rowferry.sources.scratch import create_scratch_folder

MIN_QUALITY = 0.3
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on an 80% split of the labels and score every document."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_in_fold(0, 5)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on a 75% split and identify the languages of every document."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_in_fold(2, 4)
    model = fit_language_model(documents.filter(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), model.identify().alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score AS score",
        "to_json(found.shares) AS shares",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC, then read them back and summarize each document."""
    path = create_scratch_folder(spark, "tokens").path
    vocabulary = load_vocabulary(spark, "byte_bpe_50k.json")
    write_tokens(read_table(spark, data_dir, "documents"), path, vocabulary, end_id=0)
    checksum = F.arrow_udf(_compute_checksums, "long")("ids")
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    pieces = pack_documents(
        _read_documents(spark, data_dir),
        load_vocabulary(spark, "word_bpe_49k.json"),
        end_id=2,
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top five inner-product matches of each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded bytes."""
    codec = BytePairCodec(spark, load_vocabulary(spark, "byte_bpe_50k.tiktoken"))
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", codec.round_trip().alias("coded"))
        .selectExpr(
            "doc_id",
            "length(coded.ids) DIV 4 AS n_tokens",
            "sha2(coded.ids, 256) AS ids_sha256",
            "sha2(coded.decoded, 256) AS decoded_sha256",
        )
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for license phrases and notices."""
    return scan_licenses(_read_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of texts that are identical after whitespace normalization."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 24 shards balanced by byte size."""
    return assign_shards(read_table(spark, data_dir, "documents"), 24).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 64-dimensional embedding to one of eight clusters, including a digest of its centroid."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding", 1024).alias("vector")
    )
    clustering = cluster_vectors(vectors, k=8, dimensions=64, rounds=10, seed=3)
    digest = (
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256"
    )
    clusters = clustering.clusters.selectExpr(
        "cluster", "cluster_inertia", f"{clustering.inertia}L AS inertia", digest
    )
    return clustering.assignments.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a classifier trained on keyword labels."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, URL_RULES, fit_url_model(label_by_keywords(pages)))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what five filters remove at each step of all 120 permutations."""
    return audit_filters(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return F.expr(f"crc32(binary(string(doc_id))) % {n_folds} <=> {fold}")


def _compute_checksums(lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list, serialized as little-endian unsigned 32-bit integers."""
    ids = lists.flatten().to_numpy().astype("<i4", copy=False)
    return pa.array(
        map(zlib.crc32, np.split(ids, np.cumsum(lists.value_lengths())[:-1])),
        pa.int64(),
    )
