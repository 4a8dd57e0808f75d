"""Everything held about each user in one table, for requests for access to personal data.

The table is laid out by user: users are dealt into folders by a hash of their id, and
inside a folder the files hold ranges of ids.  A lookup opens the folder of its user
and there skips what the files' statistics rule out.  A user with very many
records fills several files, which different tasks write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userlens.operators.store import VersionedTable
from userlens.plans.ingest import ACTIVITY_COLUMNS, CHANGE_COLUMNS
from userlens.sources import schemas

FOLDER = "user_folder"
FOLDERS = 64
# Per source: the record's own column in the export, its id, its time, and its other columns.
SOURCES = {
    "accounts": ("account", "user_id", "created_at", ["status", "plan", "signup_channel", "referrer_id"]),
    "profile_changes": ("profile_change", "change_id", "changed_at",
                        [c for c in CHANGE_COLUMNS if c not in ("user_id", "change_id", "changed_at")]),
    "activity": ("event", "activity_id", "ts", [c for c in ACTIVITY_COLUMNS if c not in ("user_id", "activity_id", "ts")]),
}
KEY = ["user_id", "source", "record_id", "happened_at"]
_TABLES = {"accounts": schemas.ACCOUNTS, "profile_changes": schemas.PROFILE_CHANGES, "activity": schemas.ACTIVITY}
EXPORT_SCHEMA = T.StructType([
    *[T.StructField(name, kind) for name, kind in zip(KEY, (T.LongType(), T.StringType(), T.LongType(), T.TimestampType()))],
    *[T.StructField(own, T.StructType([_TABLES[source][c] for c in rest])) for source, (own, _, _, rest) in SOURCES.items()],
    T.StructField(FOLDER, T.IntegerType())])


def _folder(user_id: Column) -> Column:
    return F.pmod(F.xxhash64(user_id.cast("long")), F.lit(FOLDERS)).cast("int")


def user_records(**tables: DataFrame) -> DataFrame:
    """One row per record of a known user in ``accounts``, ``profile_changes`` and ``activity``, with raw values.

    Records that other jobs reject are held too, and so are in it; redelivered copies appear once.
    """
    own_columns = [own for own, *_ in SOURCES.values()]
    out = None
    for source, (own, record_id, happened_at, rest) in SOURCES.items():
        rows = tables[source].filter(F.col("user_id").isNotNull()).select(*dict.fromkeys(["user_id", record_id, happened_at, *rest]))
        rows = rows if source == "accounts" else rows.distinct()
        records = rows.select("user_id", F.lit(source).alias("source"), F.col(record_id).alias("record_id"),
                              F.col(happened_at).alias("happened_at"), F.struct(*rest).alias(own))
        out = records if out is None else out.unionByName(records, allowMissingColumns=True)
    return out.select(*KEY, *own_columns)


def write_access_export(records: DataFrame, root: str) -> DataFrame:
    """Write the records as the next version of the export table and return it as read back."""
    laid_out = records.withColumn(FOLDER, _folder(F.col("user_id")))
    order = [FOLDER, "user_id", "source", "record_id"]
    store = VersionedTable(records.sparkSession, root, schema=EXPORT_SCHEMA, partition_by=[FOLDER])
    version = store.commit(laid_out.repartitionByRange(*order).sortWithinPartitions(*order))
    return store.read(version).select(*records.columns)


def records_of(spark: SparkSession, root: str, user_id: int) -> DataFrame:
    """What the newest export holds about one user, read from that user's folder alone."""
    table = VersionedTable(spark, root, schema=EXPORT_SCHEMA, partition_by=[FOLDER]).read()
    return table.filter((F.col(FOLDER) == _folder(F.lit(user_id))) & (F.col("user_id") == user_id)).drop(FOLDER)


SUBJECT_ACCESS_EXPORT_SQL = """
SELECT user_id, 'accounts' AS source, user_id AS record_id, created_at AS happened_at,
       struct_pack(status, plan, signup_channel, referrer_id) AS account, NULL AS profile_change, NULL AS event
FROM accounts
UNION ALL
SELECT DISTINCT user_id, 'profile_changes', change_id, changed_at, NULL,
       struct_pack(op, received_at, source, email, display_name, country, birth_date, tags, address), NULL
FROM profile_changes WHERE user_id IS NOT NULL
UNION ALL
SELECT DISTINCT user_id, 'activity', activity_id, ts, NULL, NULL,
       struct_pack(session_id, kind, received_at, device, path, amount)
FROM activity WHERE user_id IS NOT NULL"""
