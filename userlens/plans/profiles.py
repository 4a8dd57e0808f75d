"""Profiles from the change feed: current state, history, point-in-time and diffs.

Every upsert carries a user's whole profile and a delete removes it.  Per
user, the change with the greatest ``changed_at`` (ties to the greater
``change_id``) is the latest; arrival time never matters.  "Latest per
user" is a max-by aggregation, which Spark combines map-side, so a user
owning millions of changes costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userlens.functions import normalize as N
from userlens.functions.time import utc_date, utc_instant
from userlens.operators.ordered import ordered_within_key
from userlens.plans import sql
from userlens.plans.ingest import CHANGE_COLUMNS
from userlens.sources import schemas
from userlens.sources.schemas import PROFILE_FIELDS

PROFILE_COLUMNS = ["user_id", *PROFILE_FIELDS, "updated_at", "change_id"]
HISTORY_COLUMNS = ["user_id", "change_id", "version", "op", "valid_from", "valid_to", "is_current",
                   *PROFILE_FIELDS]
NORMALIZED_COLUMNS = ["user_id", *PROFILE_FIELDS, "updated_at"]

PROFILE_OUTPUT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    *[f for f in schemas.PROFILE_CHANGES.fields if f.name in PROFILE_FIELDS],
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("change_id", T.LongType()),
])

# Instant at which the point-in-time snapshot is taken.
SNAPSHOT_AS_OF = "2025-04-01 00:00:00"


def latest_changes(accepted: DataFrame) -> DataFrame:
    """The latest accepted change of every user (upsert or delete), with the change columns that ``accepted`` has.

    Redelivered copies do not change a maximum, so ``accepted`` may still
    contain them.  The columns travel together through the aggregation, so leave out those that nobody reads.
    """
    order = F.struct("changed_at", "change_id")
    row = F.struct(*[c for c in CHANGE_COLUMNS if c in accepted.columns])
    return (accepted.groupBy("user_id").agg(F.max_by(row, order).alias("_latest"))
            .select("_latest.*"))


def profiles_from_latest(latest: DataFrame) -> DataFrame:
    return (latest.filter(F.col("op") == "upsert")
            .select("user_id", *[f for f in PROFILE_FIELDS if f in latest.columns], F.col("changed_at").alias("updated_at"), "change_id"))


def current_profiles(accepted: DataFrame) -> DataFrame:
    """One row per user whose latest change is an upsert, raw field values."""
    return profiles_from_latest(latest_changes(accepted))


def profiles_as_of(accepted: DataFrame, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Profiles as they stood at ``as_of`` (UTC) by event time, whatever the arrival."""
    return current_profiles(accepted.filter(F.col("changed_at") <= utc_instant(as_of)))


def profile_history(accepted: DataFrame) -> DataFrame:
    """One row per accepted change with its version number and validity interval.

    ``accepted`` must hold one row per change_id.  The ordering per user
    is split by UTC day of ``changed_at`` so a user with a huge change
    history is numbered across many tasks.
    """
    ranked = ordered_within_key(
        accepted, "user_id", ["changed_at", "change_id"], utc_date("changed_at"),
        position="version", following={"valid_to": "changed_at"})
    return ranked.select(
        "user_id", "change_id", "version", "op",
        F.col("changed_at").alias("valid_from"), "valid_to",
        (F.col("valid_to").isNull() & (F.col("op") == "upsert")).alias("is_current"),
        *PROFILE_FIELDS)


def normalize_profiles(profiles: DataFrame) -> DataFrame:
    """Standardize e-mail, name, country, birth date and tags of profiles, those of them that ``profiles`` has."""
    rules = {"email": N.email, "display_name": N.display_name, "country": N.country, "birth_date": N.birth_date, "tags": N.tags,
             "address": F.col}
    return profiles.select("user_id", *[rule(f).alias(f) for f, rule in rules.items() if f in profiles.columns], "updated_at")


def snapshot_diff(accepted: DataFrame, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Users whose profile was added, removed or changed since ``as_of`` (UTC), with the changed fields."""
    order, row = F.struct("changed_at", "change_id"), F.struct("op", *PROFILE_FIELDS)
    before = F.col("changed_at") <= utc_instant(as_of)
    both = accepted.groupBy("user_id").agg(F.max_by(F.when(before, row), F.when(before, order)).alias("old"),
                                           F.max_by(row, order).alias("new"))
    was, stays = F.col("old.op").eqNullSafe("upsert"), F.col("new.op") == "upsert"
    differing = F.array_sort(F.array_compact(
        F.array(*[F.when(~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")), F.lit(f)) for f in PROFILE_FIELDS])))
    diff = both.filter(was | stays).select(
        "user_id", F.when(~was, "added").when(~stays, "removed").otherwise("changed").alias("change_type"),
        F.when(was & stays, differing).otherwise(F.array().cast("array<string>")).alias("changed_fields"))
    return diff.filter((F.col("change_type") != "changed") | (F.size("changed_fields") > 0))


def deleted_profiles(accepted: DataFrame, accounts: DataFrame) -> DataFrame:
    """Users whose latest change is a delete, with the upserts that preceded it.

    ``accepted`` must hold one row per change_id (the upsert count depends on it).
    """
    # All upserts of a user whose latest change is a delete came before it.
    latest = accepted.groupBy("user_id").agg(
        F.max_by(F.struct("op", "changed_at", "change_id"), F.struct("changed_at", "change_id")).alias("last"),
        F.count(F.when(F.col("op") == "upsert", 1)).alias("n_prior_upserts")).filter(F.col("last.op") == "delete")
    known = accounts.select("user_id", F.lit(True).alias("_has_account"))
    return (latest.join(known, "user_id", "left")
            .select("user_id", F.col("last.changed_at").alias("deleted_at"), F.col("last.change_id").alias("change_id"),
                    "n_prior_upserts",
                    F.coalesce("_has_account", F.lit(False)).alias("has_account")))


def orphan_profile_users(accepted: DataFrame, accounts: DataFrame) -> DataFrame:
    """Users with accepted changes but no account row. ``accepted``: one row per change_id."""
    orphans = accepted.join(accounts.select("user_id"), "user_id", "left_anti")
    stats = orphans.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
        F.max_by(F.col("op"), F.struct("changed_at", "change_id")).alias("_last_op"))
    return stats.select("user_id", "n_changes", "first_changed_at", "last_changed_at",
                        (F.col("_last_op") == "upsert").alias("has_profile"))


def accounts_without_profile(accounts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Accounts with no current profile: 'deleted' (latest change a delete) or 'never'."""
    latest = latest_changes(accepted).select("user_id", "op")
    joined = accounts.select("user_id", "status").join(latest, "user_id", "left")
    return (joined.filter(F.col("op").isNull() | (F.col("op") == "delete"))
            .select("user_id", "status",
                    F.when(F.col("op") == "delete", F.lit("deleted")).otherwise(F.lit("never")).alias("reason")))


CURRENT_PROFILES_SQL = f"WITH {sql.CURRENT_PROFILES} SELECT * FROM current"

PROFILES_AS_OF_SQL = f"""WITH {sql.ACCEPTED_CHANGES},
kept AS (SELECT * FROM accepted WHERE changed_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC,
           change_id DESC) AS rn FROM kept) WHERE rn = 1)
SELECT user_id, email, display_name, country, birth_date, tags, address, changed_at AS updated_at, change_id
FROM latest WHERE op = 'upsert'"""

PROFILE_HISTORY_SQL = f"""WITH {sql.ACCEPTED_CHANGES}
SELECT user_id, change_id,
       CAST(row_number() OVER w AS INTEGER) AS version, op,
       changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
       (lead(changed_at) OVER w IS NULL AND op = 'upsert') AS is_current,
       email, display_name, country, birth_date, tags, address
FROM accepted
WINDOW w AS (PARTITION BY user_id ORDER BY changed_at, change_id)"""

NORMALIZE_PROFILES_SQL = f"WITH {sql.NORMALIZED_PROFILES} SELECT * FROM normalized"

PROFILE_SNAPSHOT_DIFF_SQL = f"""WITH {sql.CURRENT_PROFILES},
old AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC,
        change_id DESC) AS rn FROM accepted WHERE changed_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00')
        WHERE rn = 1 AND op = 'upsert'),
j AS (SELECT coalesce(o.user_id, n.user_id) AS user_id, o.user_id IS NOT NULL AS in_old,
             n.user_id IS NOT NULL AS in_new,
             list_sort(list_filter([
               CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END,
               CASE WHEN o.display_name IS DISTINCT FROM n.display_name THEN 'display_name' END,
               CASE WHEN o.country IS DISTINCT FROM n.country THEN 'country' END,
               CASE WHEN o.birth_date IS DISTINCT FROM n.birth_date THEN 'birth_date' END,
               CASE WHEN o.tags IS DISTINCT FROM n.tags THEN 'tags' END,
               CASE WHEN o.address IS DISTINCT FROM n.address THEN 'address' END], lambda x: x IS NOT NULL)) AS diff
      FROM old o FULL OUTER JOIN current n ON o.user_id = n.user_id)
SELECT user_id,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN in_old AND in_new THEN diff ELSE CAST([] AS VARCHAR[]) END AS changed_fields
FROM j WHERE NOT (in_old AND in_new) OR len(diff) > 0"""

DELETED_PROFILES_SQL = f"""WITH {sql.ACCEPTED_CHANGES}, {sql.LATEST_CHANGE}
SELECT l.user_id, l.changed_at AS deleted_at, l.change_id,
       (SELECT count(*) FROM accepted a WHERE a.user_id = l.user_id AND a.op = 'upsert'
          AND (a.changed_at < l.changed_at OR (a.changed_at = l.changed_at AND a.change_id < l.change_id)))
         AS n_prior_upserts,
       l.user_id IN (SELECT user_id FROM accounts) AS has_account
FROM latest l WHERE l.op = 'delete'"""

ORPHAN_PROFILE_USERS_SQL = f"""WITH {sql.ACCEPTED_CHANGES}, {sql.LATEST_CHANGE}
SELECT a.user_id, count(*) AS n_changes, min(a.changed_at) AS first_changed_at,
       max(a.changed_at) AS last_changed_at, bool_or(l.op = 'upsert') AS has_profile
FROM accepted a JOIN latest l USING (user_id)
WHERE a.user_id NOT IN (SELECT user_id FROM accounts)
GROUP BY a.user_id"""

ACCOUNTS_WITHOUT_PROFILE_SQL = f"""WITH {sql.ACCEPTED_CHANGES}, {sql.LATEST_CHANGE}
SELECT c.user_id, c.status, CASE WHEN l.op = 'delete' THEN 'deleted' ELSE 'never' END AS reason
FROM accounts c LEFT JOIN latest l USING (user_id)
WHERE l.op IS NULL OR l.op = 'delete'"""
