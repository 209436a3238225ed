"""Test conversion parallelism and unclosed parenthesis detection on synthetic scripts."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rowferry.functions import sqltext
from rowferry.queries import scripts
from tests.helpers import to_multiset, session_settings, table


def test_single_row_group_is_repartitioned_across_all_cores(spark, tmp_path):
    arrow_table = pa.table(
        {
            "script_path": [f"{n}.sql" for n in range(4000)],
            "script_text": ["SEL 1;"] * 4000,
        }
    )
    for name in ("sql_scripts", "procedure_scripts"):
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    split_bytes = (tmp_path / "sql_scripts.parquet").stat().st_size // num_cores
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        partition_sizes = to_multiset(
            scripts.rewrite_row_limits(spark, str(tmp_path)).select(
                F.spark_partition_id()
            )
        ).values()
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 8000 / num_cores


def test_finds_unclosed_parentheses_at_any_depth(spark):
    deeply_nested = "(" * 40 + ")" * 40
    expected = {
        "": (),
        ")\n(": (2,),
        deeply_nested: (),
        f"\n({deeply_nested}": (2,),
        "(()\n(": (1, 2),
    }
    actual_df = table(spark, "code string", zip(expected)).select(
        "code", sqltext.find_unclosed_parentheses(F.col("code"))
    )
    assert to_multiset(actual_df) == to_multiset(expected.items())
