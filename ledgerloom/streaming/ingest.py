"""Incremental ingest of site events from a landing folder.

Each run takes only files not seen before (the file source's checkpoint) and
drops redelivered events by ``event_id`` with streaming deduplication, whose
keys live in the state store, so a copy arriving in a later run or after a
restart is still dropped.  The Parquet sink commits each micro-batch with the
checkpoint, so a restart never loses or repeats an event, and a run with no
new files writes nothing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk with checkpointed changelogs (large key sets)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def ingest_events(spark: SparkSession, landing: str, schema, output: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, key: str = "event_id",
                  redelivery_within: tuple[str, str] | None = None) -> StreamingQuery:
    """Run the ingest until the landing folder is drained (``availableNow``) and return the finished query.

    By default every key seen is remembered, which makes the dedupe exact
    whatever the delay between copies.  ``redelivery_within=(time_column,
    delay)`` bounds the state instead: keys are forgotten once the watermark on
    ``time_column`` passes them by ``delay``, so only copies arriving within
    that delay are dropped.
    """
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    if redelivery_within:
        column, delay = redelivery_within
        # watermarks need a zone-aware timestamp: derive one for the watermark only
        timed = stream.withColumn("_event_time", F.col(column).cast("timestamp"))
        events = timed.withWatermark("_event_time", delay).dropDuplicatesWithinWatermark([key]).drop("_event_time")
    else:
        events = stream.dropDuplicates([key])
    q = (events.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return q
