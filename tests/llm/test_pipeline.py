"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rowferry.sources.scratch import stage
from tests.helpers import arrow_table, to_multiset
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    generate_syllable_sets,
)


def get_ids_after_each_stage(spark, docs_df, data_dir):
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage_fn in corpus_pipeline.STAGES:
        docs_df = stage(stage_fn(spark, docs_df, data_dir)).rows
        assert docs_df.columns == columns or name == "packing"
        retained_df = docs_df.filter("start = 0") if name == "packing" else docs_df
        ids_by_stage[name] = [
            row.doc_id for row in retained_df.select("doc_id").collect()
        ]
    return ids_by_stage


def test_each_stage_removes_its_target_documents(spark, corpus_dir):
    texts, labels = (
        pq.read_table(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    sample = texts.join(labels, "doc_id")
    high_quality_docs = [
        row
        for row in sample.sort_by("doc_id").to_pylist()
        if row["quality"] == 1 and row["n_chars"] > 2000
    ]
    text = high_quality_docs[0]["text"]
    # These five documents are synthetic and have no language label to train on.
    synthetic_docs = {
        5000: "12345 67890",
        5001: "λόγος και έργο " * 40,
        5002: "### ".join(high_quality_docs[1]["text"].split()),
        5003: text.replace(" ", "  "),
        5004: f"{text} one more",
    }
    rows = [*sample.to_pylist(), *synthetic_docs.items()]
    ids_by_stage = get_ids_after_each_stage(spark, documents(spark, rows), corpus_dir)
    assert [
        min(synthetic_docs.keys() & ids, default=None) for ids in ids_by_stage.values()
    ] == [5002, 5003, 5004, None, None]
    assert len(
        {row["doc_id"] for row in high_quality_docs}
        - set(ids_by_stage["quality_classifier"])
    ) <= 0.03 * len(high_quality_docs)
    assert sorted(ids_by_stage["packing"]) == sorted(ids_by_stage["near_dedup"])


# Ids that each stage removes from the edge-case rows plus a second null-id row, when there is no training data.
_REMOVED_IDS_BY_STAGE = {
    "language_id": [0, 1, 2, 3, 5],
    "quality_classifier": [],
    "exact_dedup": [1, 3, 50, None],
    "near_dedup": [50],
    "packing": [],
}


@pytest.mark.parametrize(
    "rows", [[*make_edge_case_rows(), (None, "no id")], []], ids=["awkward", "empty"]
)
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_retains_expected_edge_case_rows(spark, tmp_path, name, rows):
    pq.write_table(
        arrow_table("doc_id long, quality int", []), tmp_path / "labels.parquet"
    )
    docs_df = documents(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    retained_df = result_df.filter("start = 0") if name == "packing" else result_df
    assert to_multiset(retained_df.select("doc_id")) == to_multiset(
        row[:1] for row in rows
    ) - to_multiset(zip(_REMOVED_IDS_BY_STAGE[name]))
    assert result_df.columns == docs_df.columns or name == "packing"


def test_language_id_stage_supports_1000_languages(spark, sample_dir):
    rng = random.Random(17)
    syllable_sets = generate_syllable_sets(rng, 1000)
    docs_df = documents(
        spark,
        [
            (n, generate_text(rng, 30, syllables), f"l{n}")
            for n, syllables in enumerate(syllable_sets)
        ],
    )
    assert corpus_pipeline.keep_identified(spark, docs_df, sample_dir).count() == 1000


def test_end_to_end_run_packs_most_sample_documents(spark, sample_dir):
    totals_df = corpus_pipeline.run(spark, sample_dir).selectExpr(
        "count(DISTINCT doc_id)",
        "sum(length)",
        "sum(IF(start = 0, doc_tokens, 0))",
        "max(sequence_id)",
    )
    num_docs, packed_tokens, total_tokens, last_sequence_id = totals_df.first()
    assert (
        120 < num_docs < 200
        and packed_tokens == total_tokens
        and last_sequence_id == (total_tokens - 1) // 4096
    )
