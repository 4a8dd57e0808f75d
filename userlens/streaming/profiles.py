"""Continuous maintenance of current profiles from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from userlens.operators.store import VersionedTable
from userlens.plans import ingest, profiles
from userlens.plans.stored import merge_profile_batch
from userlens.sources import schemas
from userlens.streaming.batches import batch_merger, file_stream, run_until_caught_up


def _merge(batch: DataFrame, previous) -> dict[str, DataFrame]:
    rejected = ingest.rejected_changes(batch)
    if previous["quarantine"] is not None:
        rejected = previous["quarantine"].unionByName(
            rejected.join(previous["quarantine"].select("change_id"), "change_id", "left_anti"))
    return {"state": merge_profile_batch(previous["state"], batch), "quarantine": rejected}


def stream_profile_changes(spark: SparkSession, feed_dir: str, feed_glob: str, store_dir: str,
                           checkpoint_dir: str, max_files: int | None = None) -> DataFrame:
    """Apply every available change to the stored profile table; return the current profiles.

    Each micro-batch is validated, freed of repeats and merged by the
    latest-change rule into a stored table of each user's latest change
    (deletes kept, so an older upsert arriving later cannot revive a
    profile).  Changes seen before never win again, however late they are.
    """
    stores = {"state": VersionedTable(spark, f"{store_dir}/state"),
              "quarantine": VersionedTable(spark, f"{store_dir}/quarantine")}
    raw = file_stream(spark.readStream.schema(schemas.PROFILE_CHANGES), feed_dir, feed_glob, max_files)
    query = (raw.writeStream.foreachBatch(batch_merger(stores, _merge))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return read_profiles(spark, store_dir)


def read_profiles(spark: SparkSession, store_dir: str) -> DataFrame:
    state = VersionedTable(spark, f"{store_dir}/state").read()
    if state is None:
        return spark.createDataFrame([], profiles.PROFILE_OUTPUT_SCHEMA)
    return profiles.profiles_from_latest(state)
