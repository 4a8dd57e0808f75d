"""Continuous ingestion of the activity feed.

Clean events are appended to a parquet file sink, whose commit log makes
each micro-batch land exactly once; the stream's repeat removal keeps
every activity_id seen so far in the state store (RocksDB on clusters),
so a redelivery in a later micro-batch is dropped too.  Rows without an
event time go to a quarantine sink.  Late events are never dropped: no
watermark bounds the repeat removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.functions import normalize as N
from userlens.plans.ingest import ACTIVITY_COLUMNS
from userlens.sources import schemas
from userlens.streaming.batches import file_stream, run_until_caught_up


def stream_activity_ingest(spark: SparkSession, feed_dir: str, feed_glob: str, out_dir: str,
                           checkpoint_dir: str, max_files: int | None = None) -> DataFrame:
    """Ingest everything available in the feed folder; return the clean table as read back.

    Re-running with the same ``checkpoint_dir`` resumes after the last
    committed micro-batch and processes only files not yet seen.
    """
    raw = file_stream(spark.readStream.schema(schemas.ACTIVITY), feed_dir, feed_glob, max_files)
    clean = (raw.filter(F.col("ts").isNotNull()).dropDuplicates(["activity_id"])
             .withColumn("kind", N.token("kind")).select(*ACTIVITY_COLUMNS))
    rejected = (raw.filter(F.col("ts").isNull()).dropDuplicates(["activity_id"])
                .withColumn("reason", F.lit("null_ts")))
    queries = [
        clean.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/clean")
        .trigger(availableNow=True).start(f"{out_dir}/clean"),
        rejected.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(availableNow=True).start(f"{out_dir}/quarantine"),
    ]
    for query in queries:
        run_until_caught_up(query)
    return read_clean(spark, out_dir)


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(schemas.ACTIVITY).parquet(f"{out_dir}/clean")


def clean_event_stream(spark: SparkSession, out_dir: str, max_files: int | None = None) -> DataFrame:
    """The clean table written by :func:`stream_activity_ingest`, read as a stream."""
    reader = spark.readStream.schema(schemas.ACTIVITY)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{out_dir}/clean")
