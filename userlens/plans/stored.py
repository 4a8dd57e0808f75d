"""Jobs that maintain stored tables: clean tables, batch merges, exports, erasure.

Every job writes through :class:`userlens.operators.store.VersionedTable`,
so reruns are idempotent and readers never see a partial result.  The
daily merges apply arrival batches in date order to a stored table that
starts empty, and store what each day changes; because "latest change wins" and version numbering are
order-independent, the final table equals a recomputation over all input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userlens.functions.time import utc_date
from userlens.operators.ordered import ordered_within_key
from userlens.operators.store import VersionedTable
from userlens.plans import ingest, profiles, sql
from userlens.sources import schemas

ARRIVAL_DATE = "arrival_date"
# Beside the clean events: those that readers get after an erasure, and the users whose events were removed.
RELEASED, ERASURE_LOG = "activity_released", "erasure_log"


def write_clean_activity(raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean event table and its quarantine; return both as read back.

    After an erasure, the events released to readers are renewed too, again without those of erased users.
    """
    spark = raw.sparkSession
    clean = VersionedTable(spark, f"{out_dir}/activity_clean")
    quarantine = VersionedTable(spark, f"{out_dir}/activity_quarantine")
    clean.commit(ingest.clean_activity(raw))
    quarantine.commit(ingest.quarantined_activity(raw))
    erased = VersionedTable(spark, f"{out_dir}/{ERASURE_LOG}").read()
    if erased is not None:
        released = clean.read().join(erased.select("user_id"), "user_id", "left_anti")
        VersionedTable(spark, f"{out_dir}/{RELEASED}").commit(released.select(*ingest.ACTIVITY_COLUMNS))
    return clean.read(), quarantine.read()


def released_activity(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The ingested events that reports may use: without those of erased users once there was an erasure."""
    released = VersionedTable(spark, f"{out_dir}/{RELEASED}").read()
    return VersionedTable(spark, f"{out_dir}/activity_clean").read() if released is None else released


def write_clean_changes(raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean change table and its quarantine; return both as read back."""
    spark = raw.sparkSession
    clean = VersionedTable(spark, f"{out_dir}/profile_changes_clean")
    quarantine = VersionedTable(spark, f"{out_dir}/profile_changes_quarantine")
    clean.commit(ingest.accepted_changes(raw))
    quarantine.commit(ingest.rejected_changes(raw))
    return clean.read(), quarantine.read()


def stage_arrival_batches(raw: DataFrame, folder: str) -> list:
    """Lay the raw feed out as one folder per UTC arrival date, to merge it day by day; return the dates in order."""
    dated = raw.withColumn(ARRIVAL_DATE, utc_date("received_at"))
    dated.write.partitionBy(ARRIVAL_DATE).parquet(folder)
    return [r[0] for r in dated.select(ARRIVAL_DATE).distinct().orderBy(ARRIVAL_DATE).collect()]


def arrival_contents(raw: DataFrame) -> dict:
    """Per UTC arrival date, in order, its number of rows and the sum of their hashes: a change to a day's rows changes it.

    That is one short text per day, however many rows there are.
    """
    days = raw.groupBy(utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*raw.columns).cast("decimal(20,0)")).alias("hashes"))
    return {r.day: f"{r.n}:{r.hashes}" for r in days.orderBy("day").collect()}


def read_arrival_batch(spark: SparkSession, folder: str, day) -> DataFrame:
    """One day's batch, read straight from its folder (no listing of the other days)."""
    return spark.read.schema(schemas.PROFILE_CHANGES).parquet(f"{folder}/{ARRIVAL_DATE}={day.isoformat()}")


def _merge_arrivals(raw: DataFrame, store: VersionedTable, merged: Callable[[DataFrame | None, DataFrame], DataFrame],
                    table: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge every arrival day that the stored table lacks, or knows with other rows, in date order; return the table.

    A version of the stored table holds what one day's merge changed, and notes the day and what the day held: ``merged``
    finds the changes of all days at once, and ``table`` puts the table together from the versions.  Rows that
    arrive for a day after it was merged, and days before the last one merged, are therefore found by the next run.
    """
    contents = arrival_contents(raw)
    known = dict(note.split(" ") for note in store.notes())
    pending = {day: f"{day.isoformat()} {content}" for day, content in contents.items() if known.get(day.isoformat()) != content}
    if pending:
        before = store.read_all()
        store.commit_each(merged(before if before is None else table(before), raw.filter(utc_date("received_at").isin([*pending]))),
                          ARRIVAL_DATE, pending)
    rows = store.read_all()
    return table(raw.sparkSession.createDataFrame([], store.schema_of_all()) if rows is None else rows)


# --- latest-state merge -----------------------------------------------------------

def _changes_at(changes: DataFrame, places: DataFrame) -> DataFrame:
    """The whole rows of those changes that ``places`` names by all its columns, among them the change_id.

    Only they are looked up, so finding the latest change never sorts profiles.  Copies of a change stay.
    """
    wanted = places.select(*[F.col(c).alias(f"_{c}") for c in places.columns]).hint("shuffle_hash")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) if c == "change_id" else F.col(c) == F.col(f"_{c}") for c in places.columns]
    return changes.join(wanted, same, "left_semi")


def profile_upserts(state: DataFrame | None, batches: DataFrame) -> DataFrame:
    """The changes that each arrival day brings into the stored latest-change table, with that day.

    The days are merged in date order, for all users at once: a day's latest change of a user counts if it is later than all
    that the table and the days before it hold.  A change that arrived twice that day comes twice.
    """
    accepted = ingest.accepted_changes(batches, dedup=False).withColumn(ARRIVAL_DATE, utc_date("received_at"))
    key = F.struct("changed_at", "change_id")
    daily = accepted.groupBy("user_id", ARRIVAL_DATE).agg(F.max(key).alias("_key"))
    if state is not None:
        daily = daily.unionByName(state.select("user_id", key.alias("_key")), allowMissingColumns=True)
    # One row per user and day; the stored change, without a day, comes first.
    earlier = Window.partitionBy("user_id").orderBy(ARRIVAL_DATE).rowsBetween(Window.unboundedPreceding, -1)
    later = (daily.withColumn("_seen", F.max("_key").over(earlier))
             .filter(F.col(ARRIVAL_DATE).isNotNull() & (F.col("_seen").isNull() | (F.col("_key") > F.col("_seen")))))
    return _changes_at(accepted, later.select("user_id", ARRIVAL_DATE, "_key.*")).select(ARRIVAL_DATE, *ingest.CHANGE_COLUMNS)


def latest_stored_changes(rows: DataFrame) -> DataFrame:
    """The stored latest-change table after all merges in ``rows``: one row per user."""
    latest = rows.groupBy("user_id").agg(F.max(F.struct("changed_at", "change_id")).alias("_key"))
    return profiles.latest_changes(_changes_at(rows, latest.select("user_id", "_key.*")))


def merge_profile_batch(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a raw arrival batch, of one day or several, into the stored latest-change table.

    ``state`` holds each user's latest accepted change, deletes included,
    so that an older upsert arriving later cannot revive a deleted profile.
    A change equal to or older than the stored one leaves the user as is,
    which makes re-applying a batch a no-op.
    """
    upserts = profile_upserts(state, batch).drop(ARRIVAL_DATE)
    return profiles.latest_changes(upserts if state is None else state.unionByName(upserts))


def replay_profile_batches(raw: DataFrame, work: str) -> DataFrame:
    """Apply every daily arrival batch that is new or changed, in date order; return the final stored profile table."""
    store = VersionedTable(raw.sparkSession, f"{work}/profile_state", schema=schemas.PROFILE_CHANGES)
    return profiles.profiles_from_latest(_merge_arrivals(raw, store, profile_upserts, latest_stored_changes))


# --- version-history merge --------------------------------------------------------

HISTORY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("change_id", T.LongType()),
    T.StructField("version", T.IntegerType()), T.StructField("op", T.StringType()),
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
    *[f for f in schemas.PROFILE_CHANGES.fields if f.name in schemas.PROFILE_FIELDS],
])
# What a version keeps for good; its number and end change when a late change is put before or behind it.
_FIXED = ["user_id", "op", "valid_from", *schemas.PROFILE_FIELDS]


def _renumbered(new: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The versions that each arrival day inserts, renumbers or closes: (arrival_date, change_id, version, valid_to).

    ``new`` and ``stored`` have the columns user_id, change_id and changed_at, and ``new`` the arrival date.  A day
    touches a user's versions from its earliest change on, and the version before that.
    """
    day = utc_date("changed_at")
    changes = new.withColumn("_known", F.col(ARRIVAL_DATE)).drop(ARRIVAL_DATE)
    if stored is not None:
        changes = changes.unionByName(stored.join(new.select("user_id").distinct(), "user_id", "left_semi")
                                      .withColumn("_known", F.lit("0001-01-01").cast("date")))
    changes = changes.withColumn("_day", day)
    merges = new.groupBy("user_id", ARRIVAL_DATE).agg(F.min(day).alias("_from"))

    # What the table holds of a user when a day is merged is looked up in counts by day, so no user is too large for it.
    counts = changes.groupBy("user_id", "_day", "_known").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct("changed_at", "change_id")).alias("_last"))
    older = F.col("_day") < F.col("_from")
    touched = (merges.join(counts, "user_id").filter(F.col("_known") <= F.col(ARRIVAL_DATE)).groupBy("user_id", ARRIVAL_DATE).agg(
        F.coalesce(F.sum(F.when(older, F.col("_n"))), F.lit(0)).alias("_n_older"), F.max(F.when(older, F.col("_last"))).alias("_previous"),
        F.collect_set(F.when(~older, F.col("_day"))).alias("_days")))
    later = (changes.join(touched.select("user_id", ARRIVAL_DATE, "_n_older", F.explode("_days").alias("_day")), ["user_id", "_day"])
             .filter(F.col("_known") <= F.col(ARRIVAL_DATE))
             .select("user_id", ARRIVAL_DATE, "_n_older", "changed_at", "change_id"))
    previous = touched.filter("_n_older > 0").select("user_id", ARRIVAL_DATE, "_n_older", "_previous.*")
    touched_versions = later.unionByName(previous).withColumn("_merge", F.struct("user_id", ARRIVAL_DATE)).drop("user_id", ARRIVAL_DATE)
    placed = ordered_within_key(touched_versions, "_merge", ["changed_at", "change_id"], day, position="_place",
                                following={"valid_to": "changed_at"})
    version = F.greatest(F.col("_n_older") - 1, F.lit(0)) + F.col("_place")
    return placed.select(F.col("_merge")[ARRIVAL_DATE].alias(ARRIVAL_DATE), "change_id", version.cast("int").alias("version"), "valid_to")


def _first_arrivals(batches: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted changes, once each, with these columns and their earliest arrival date."""
    accepted = (ingest.accepted_changes(batches, dedup=False).withColumn(ARRIVAL_DATE, utc_date("received_at"))
                .withColumnRenamed("changed_at", "valid_from"))
    return accepted.groupBy("change_id", *columns).agg(F.min(ARRIVAL_DATE).alias(ARRIVAL_DATE))


def history_changes(history: DataFrame | None, batches: DataFrame) -> DataFrame:
    """What each arrival day changes in the stored version history when the days are merged in date order, with that day.

    A late change is placed by event time, closing or splitting its neighbours and renumbering what follows.  A row
    holds either the fixed columns of a new version, or the number and end that a version, new or not, has from then on: so
    renumbering never copies a profile.  Change ids already stored, or delivered on an earlier day, are ignored.
    """
    new, placed, stored = _first_arrivals(batches, _FIXED), _first_arrivals(batches, ["user_id", "valid_from"]), None
    if history is not None:
        known = history.select("change_id")
        new, placed = new.join(known, "change_id", "left_anti"), placed.join(known, "change_id", "left_anti")
        stored = history.select("user_id", "change_id", F.col("valid_from").alias("changed_at"))
    numbers = _renumbered(placed.withColumnRenamed("valid_from", "changed_at"), stored)
    return new.unionByName(numbers, allowMissingColumns=True)


def history_table(rows: DataFrame) -> DataFrame:
    """The version history after all merges in ``rows``, of which those with a greater ``v`` came later."""
    found = rows.groupBy("change_id").agg(
        F.max_by(F.struct("version", "valid_to"), F.when(F.col("version").isNotNull(), F.col("v"))).alias("_now"),
        F.first(F.when(F.col("op").isNotNull(), F.struct(*_FIXED)), ignorenulls=True).alias("_fixed"))
    return found.select("change_id", "_now.*", "_fixed.*").withColumn(
        "is_current", F.col("valid_to").isNull() & (F.col("op") == "upsert")).select(*profiles.HISTORY_COLUMNS)


def merge_history_batch(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a raw arrival batch, of one day or several, into the stored version-history table.

    Change ids already stored are ignored, so re-applying a batch changes nothing.
    """
    changed = history_changes(history, batch).withColumn("v", F.unix_date(ARRIVAL_DATE)).drop(ARRIVAL_DATE)
    if history is not None:
        changed = changed.unionByName(history.drop("is_current").withColumn("v", F.lit(-2**31)))
    return history_table(changed)


def replay_history_batches(raw: DataFrame, work: str) -> DataFrame:
    """Apply every daily arrival batch that is new or changed to the version history; return the final table."""
    store = VersionedTable(raw.sparkSession, f"{work}/profile_history", schema=HISTORY_SCHEMA)
    return _merge_arrivals(raw, store, history_changes, history_table)


# --- publishing -------------------------------------------------------------------

EXPORT_PARTITION = "partition"


def export_rows(normalized: DataFrame) -> DataFrame:
    return normalized.withColumn(EXPORT_PARTITION, F.coalesce(F.col("country"), F.lit("unknown")))


def publish_profiles(normalized: DataFrame, root: str) -> DataFrame:
    """Write normalized profiles partitioned by country as the next export version.

    Readers take the greatest committed version (see :func:`read_export`),
    so a rerun replaces the previous export as a whole: no mix of two runs,
    and profiles deleted since the last run are gone.
    """
    rows = export_rows(normalized)
    store = VersionedTable(normalized.sparkSession, root, schema=rows.schema, partition_by=[EXPORT_PARTITION])
    version = store.commit(rows)
    return store.read(version).select(*rows.columns)


def read_export(spark: SparkSession, root: str, schema) -> DataFrame | None:
    return VersionedTable(spark, root, schema=schema, partition_by=[EXPORT_PARTITION]).read()


def erase_users(raw: DataFrame, deleted: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Release the clean events without those of deleted users, and log the removals.

    ``out_dir`` is the folder that :func:`write_clean_activity` writes to, which from
    then on leaves the same users out of what it releases.  Readers use :func:`released_activity`.
    Other versions stay on disk until the storage's own retention removes them.

    Returns (remaining events, erasure log) as read back.  Anonymous events
    never match a deleted user and stay.
    """
    spark, events = raw.sparkSession, ingest.clean_activity(raw)
    erased = deleted.select("user_id").distinct()
    remaining = events.join(erased, "user_id", "left_anti").select(*ingest.ACTIVITY_COLUMNS)
    removed = events.join(erased, "user_id", "left_semi").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_removed"))
    log = (erased.join(removed, "user_id", "left")
           .select("user_id", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_events_removed")))
    kept_store = VersionedTable(spark, f"{out_dir}/{RELEASED}")
    log_store = VersionedTable(spark, f"{out_dir}/{ERASURE_LOG}")
    kept_store.commit(remaining)
    log_store.commit(log)
    return kept_store.read(), log_store.read()


EXPORT_PROFILES_SQL = f"""WITH {sql.NORMALIZED_PROFILES}
SELECT *, coalesce(country, 'unknown') AS partition FROM normalized"""

ERASE_DELETED_USERS_SQL = f"""WITH {sql.CLEAN_ACTIVITY}, {sql.ACCEPTED_CHANGES}, {sql.LATEST_CHANGE}
SELECT * FROM clean
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM latest WHERE op = 'delete')"""
