"""Ingestion of the raw feeds: validation, repeat removal and quarantine.

Both feeds are delivered at least once, so a record may arrive several
times; copies share their id (``activity_id`` / ``change_id``) and are
equal in every column.  Repeats are therefore removed with a whole-row
``distinct``, which Spark runs as a hash aggregation (a per-id
``dropDuplicates`` keeps the first value of every string column and is
planned as a sort-based aggregation, about a third slower).  Ingestion
keeps one row per id, normalizes the enumerated column
(event ``kind`` / change ``op``) and routes rows that cannot be used to a
quarantine table with the reason.  Nothing else is altered: every other
column keeps its raw value, so later plans decide how to standardize.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlens.functions import normalize as N
from userlens.plans import sql

ACTIVITY_COLUMNS = ["activity_id", "user_id", "session_id", "kind", "ts", "received_at",
                    "device", "path", "amount"]
CHANGE_COLUMNS = ["change_id", "user_id", "op", "changed_at", "received_at", "source",
                  "email", "display_name", "country", "birth_date", "tags", "address"]
QUARANTINE_COLUMNS = ["change_id", "reason", "user_id", "op", "changed_at", "received_at"]


def clean_activity(raw: DataFrame, dedup: bool = True, columns: Sequence[str] = ACTIVITY_COLUMNS) -> DataFrame:
    """One row per activity_id with an event time, kind trimmed and lower-cased.

    ``dedup=False`` skips the repeat removal for consumers whose result is
    the same on repeated rows (min/max/distinct-only aggregates); that
    saves a full shuffle of the event table.  ``columns`` names what the
    consumer reads; only that and the activity_id are then read and shuffled.
    """
    events = raw.filter(F.col("ts").isNotNull()).select(*dict.fromkeys(["activity_id", *columns]))
    if dedup:
        events = events.distinct()
    return events.withColumn("kind", N.token("kind")) if "kind" in columns else events


def quarantined_activity(raw: DataFrame) -> DataFrame:
    """Rows without an event time, once per activity_id, with the reason."""
    return (raw.filter(F.col("ts").isNull()).select(*ACTIVITY_COLUMNS).distinct()
            .withColumn("reason", F.lit("null_ts")))


def rejection_reason() -> F.Column:
    """The first validation rule a raw change record breaks, or null when it is valid."""
    op = N.token("op")
    return (F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
            .when(F.col("changed_at").isNull(), F.lit("null_changed_at"))
            .when(op.isNull() | ~op.isin(*N.VALID_OPS), F.lit("bad_op")))


def accepted_changes(raw: DataFrame, dedup: bool = True, columns: Sequence[str] = CHANGE_COLUMNS) -> DataFrame:
    """Valid change records, one per change_id, with op normalized.

    A record is valid with a user_id, a changed_at and an op that is
    'upsert' or 'delete' after trimming and lower-casing.  ``dedup=False``
    keeps redelivered copies for consumers that are insensitive to them.
    ``columns`` names what the consumer reads besides the change_id and op.
    """
    valid = raw.filter(rejection_reason().isNull()).select(*dict.fromkeys(["change_id", *columns, "op"]))
    if dedup:
        valid = valid.distinct()
    return valid.withColumn("op", N.token("op"))


def rejected_changes(raw: DataFrame) -> DataFrame:
    """Invalid change records once per change_id, with the first failing rule as reason."""
    return (raw.withColumn("reason", rejection_reason())
            .filter(F.col("reason").isNotNull())
            .select(*QUARANTINE_COLUMNS)
            .distinct())


INGEST_ACTIVITY_SQL = f"WITH {sql.CLEAN_ACTIVITY} SELECT * FROM clean"

INGEST_PROFILE_CHANGES_SQL = f"WITH {sql.ACCEPTED_CHANGES} SELECT * FROM accepted"

QUARANTINE_PROFILE_CHANGES_SQL = f"""
SELECT DISTINCT change_id,
       CASE WHEN user_id IS NULL THEN 'null_user_id'
            WHEN changed_at IS NULL THEN 'null_changed_at'
            ELSE 'bad_op' END AS reason,
       user_id, op, changed_at, received_at
FROM profile_changes
WHERE user_id IS NULL OR changed_at IS NULL OR {sql.token('op')} IS NULL
   OR {sql.token('op')} NOT IN ('upsert', 'delete')"""
