"""Parquet readers for a folder holding ``<table>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from userlens.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, base_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read(spark, base_dir, "accounts", schemas.ACCOUNTS)


def read_profile_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read(spark, base_dir, "profile_changes", schemas.PROFILE_CHANGES)


def read_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read(spark, base_dir, "activity", schemas.ACTIVITY)
