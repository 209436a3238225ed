"""Stream incoming files and commit each micro-batch to a warehouse exactly once."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowferry.plans.maintenance import compact_fragmented_tables
from rowferry.sources.files import get_read_options
from rowferry.sources.warehouse import Transaction, Warehouse

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_READER_GRACE_PERIOD = timedelta(days=1)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_arrival: int = 1000,
) -> DataFrame:
    """Read files from a directory or glob as a stream, using an explicit schema."""
    options = {**get_read_options(file_format), "maxFilesPerTrigger": files_per_arrival}
    return spark.readStream.load(
        path, format=file_format, schema=schema, mode="FAILFAST", **options
    )


def start_transactional_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch`` in a warehouse transaction.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the query processes all
    available data and stops. The checkpoint is stored in the warehouse under the query's ``name``.
    Spark can replay the last micro-batch after a restart, so the batch ID is committed with the
    data to make writes idempotent. Directories that the query wrote and later replaced are
    deleted after one day.
    """
    progress_key = f"stream/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        last_commit = warehouse.note(progress_key) or {
            "query_id": query_id,
            "arrival": -1,
        }
        if last_commit["query_id"] != query_id:
            raise RuntimeError(
                f"the checkpoint of {name} is not the one its tables were built with"
            )
        if batch_id <= last_commit["arrival"]:
            # Stateful operators must still process a replayed batch to update their state.
            batch_df.write.save(format="noop", mode="append")
            return
        # The streaming session may disable adaptive query execution, which skew handling requires.
        batch_df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        with warehouse.transaction() as txn:
            process_batch(txn, batch_df)
            compact_fragmented_tables(txn)
            txn.notes[progress_key] = {"query_id": query_id, "arrival": batch_id}
        warehouse.clear_unused(_READER_GRACE_PERIOD)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=warehouse.folder / f"checkpoints/{name}")
