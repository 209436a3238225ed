"""Tests that history loads avoid unnecessary recomputation and shuffles of wide rows."""

from pyspark.sql import functions as F

from rowferry.plans.changes import FOREIGN_STREAM, apply_changes
from rowferry.plans.filings import APPROVALS, HEADERS, MEMBERS, SUMMARIES
from rowferry.queries.tables import SCHEMAS, staging
from rowferry.sources.layouts import BATCH_PARTITIONED_LAYOUT
from tests.helpers import to_multiset, get_shuffle_row_counts, while_writing


def test_append_sized_from_source_computes_rows_once_and_splits_skewed_partition(
    spark, warehouse
):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def count_calls(value):
        call_count.add(1)
        return value

    source = spark.range(8000).selectExpr(
        "id", "CASE WHEN id > 0 THEN least(id, 3) END AS batch_id"
    )
    with warehouse.transaction() as txn:
        txn.append(
            "t",
            source.withColumn("id", count_calls("id")),
            BATCH_PARTITIONED_LAYOUT,
            made_from=source,
        )
        txn.append("t", source.limit(0), made_from=source.limit(0))
    files = warehouse.read("t").inputFiles()
    assert call_count.value == 8000 and to_multiset(warehouse.read("t")) == to_multiset(
        source
    )
    assert sum("batch_id=3" in file for file in files) == 8 and len(files) == 11


def test_member_deduplication_shuffles_only_duplicates(spark, warehouse, tmp_path):
    column_exprs = {
        **{
            "message_ref": "'m'",
            "country": "'DE'",
            "batch_id": "1",
            "body_id": "1",
            "message_id": "1",
        },
        **{
            "seq_id": "id",
            "member_id": "nullif(id % 5000, 0)",
            "op_type": "'I'",
            "process_flag": "'Y'",
        },
    }
    for name, row_count in {
        HEADERS: 1,
        APPROVALS: 1,
        SUMMARIES: 1,
        MEMBERS: 5010,
    }.items():
        dtypes = spark.createDataFrame([], SCHEMAS[name]).dtypes
        columns = (
            f"CAST({column_exprs.get(column, 'NULL')} AS {dtype}) AS {column}"
            for column, dtype in dtypes
        )
        spark.range(row_count).selectExpr(*columns).write.parquet(
            str(tmp_path / "staged" / f"{name}.parquet")
        )

    with while_writing(
        lambda df: [get_shuffle_row_counts(df, "member_id")]
        * ("member_name" in df.columns)
    ) as writes:
        apply_changes(
            warehouse,
            staging(spark, str(tmp_path / "staged")),
            "r",
            stream=FOREIGN_STREAM,
            feeds=[MEMBERS],
        )
    assert to_multiset(
        warehouse.read("member_history").select("seq_id")
    ) == to_multiset(zip(range(5000)))
    assert len(writes) == 1 and 5000 <= sum(writes[0]) < 5500
