"""Return labels maintained from a stream of encounter rows.

The stream is read with Structured Streaming (a folder of parquet files,
or any other streaming source with the encounter columns). Each
micro-batch is merged into a ``ReturnLabelStore`` through ``foreachBatch``;
progress is kept in the query's checkpoint folder, and because merges are
idempotent a batch replayed after a failure or restart leaves the same
labels: no loss, no duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from returnlens.streaming.label_store import ReturnLabelStore


def start_label_stream(spark: SparkSession, source_dir: str, schema, store: ReturnLabelStore,
                       checkpoint_dir: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    stream: DataFrame = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                         .parquet(source_dir))

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    writer = (stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", os.path.join(checkpoint_dir, "progress")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_until_caught_up(spark: SparkSession, source_dir: str, schema, store: ReturnLabelStore,
                        checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process everything currently in ``source_dir`` and return the labels."""
    q = start_label_stream(spark, source_dir, schema, store, checkpoint_dir, files_per_batch)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return store.labels()
