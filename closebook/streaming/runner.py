"""Exactly-once streaming writes to a warehouse.

Spark may replay a micro-batch after a restart. Each batch's writes are therefore committed
atomically with its batch id, and batches that are already committed are skipped.

These jobs run their joins inside each micro-batch as ordinary batch joins. This lets them isolate
hot keys, read up-to-date lookup tables, and keep their state in ordinary tables that can be
queried directly.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from closebook.sources.folders import Folder
from closebook.sources.scratch import scratch_scope
from closebook.sources.warehouse import Warehouse, empty_frame

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SMALL_STATE_PARTITIONS = 8


def apply_stream(
    name: str,
    stream: DataFrame,
    target: str | None,
    process_batch: Callable[[DataFrame, Warehouse], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> Warehouse:
    """Run ``process_batch`` on each new micro-batch, and return the warehouse when the query ends.

    ``name`` identifies the stream's checkpoint and progress within the target. The query stops
    after processing all available data, unless ``trigger_interval`` (e.g. '5 minutes') is set.
    """
    spark = stream.sparkSession
    initial_warehouse = Warehouse(spark, target)
    location = initial_warehouse.location
    last_batch_key = f"{name}.last_batch"
    checkpoints = Folder(spark, f"{location}/_checkpoints")
    if last_batch_key in initial_warehouse.marks and name not in checkpoints:
        # Batch ids would restart at 0, so new batches would be skipped as already committed.
        raise RuntimeError(
            f"{location} has lost the checkpoint of {name}; start a new target"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(batch.sparkSession, location)
        if (
            last_batch_key in warehouse.marks
            and batch_id <= warehouse.marks[last_batch_key]
        ):
            # Stateful operators commit their state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            process_batch(batch, warehouse)
        warehouse.marks[last_batch_key] = batch_id
        warehouse.commit()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{checkpoints.location}/{name}")
        .trigger(**trigger)
    )
    query = (
        _start_with_small_state(spark, writer)
        if output_mode == "complete"
        else writer.start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if last_batch_key not in Warehouse(spark, location).marks:
        # No data has arrived yet. Process an empty batch to create the tables.
        commit_batch(empty_frame(spark, stream.schema), -1)
    return Warehouse(spark, location)


def _start_with_small_state(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start a small complete-mode aggregation with fewer shuffle partitions.

    A query keeps one state store per shuffle partition configured at startup, and commits each in
    every batch. With the thousands of partitions the ledger needs, nearly all would be empty.
    """
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, _SMALL_STATE_PARTITIONS)
    try:
        return writer.start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)
