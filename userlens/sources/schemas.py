"""Declared schemas of the input tables.

Reading by a declared schema (instead of inferring it) keeps every job's
types stable when a feed file is missing a column or carries an extra one.
"""

from pyspark.sql import types as T

ADDRESS = T.StructType([
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("postcode", T.StringType()),
])

ACCOUNTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("signup_channel", T.StringType()),
    T.StructField("referrer_id", T.LongType()),
])

PROFILE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("address", ADDRESS),
])

ACTIVITY = T.StructType([
    T.StructField("activity_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("device", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("amount", T.DoubleType()),
])

PROFILE_FIELDS = ["email", "display_name", "country", "birth_date", "tags", "address"]
