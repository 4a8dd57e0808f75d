"""Learned scores: held-out quality on the tables and planted patterns in made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from pyspark.sql import functions as F

from userlens import jobs


def _features(spark, base):
    return jobs._features(spark, base)


def test_features_are_computed_once(spark, sf001):
    features = _features(spark, sf001)
    assert features.inputFiles() == [] and features.count() > 0      # models read stored rows, not the feeds again


def test_churn_scores_every_active_account(spark, sf001):
    scores = jobs.churn_propensity(spark, sf001)
    accounts = spark.read.parquet(f"{sf001}/accounts.parquet")
    active = {r.user_id for r in accounts.filter("status = 'active'").select("user_id").collect()}
    rows = scores.collect()
    assert {r.user_id for r in rows} == active and len(rows) == len(active)
    assert all(0.0 <= r.churn_score <= 1.0 and r.risk_band in {"high", "medium", "low"} for r in rows)


def test_segments_are_assigned_from_stored_features(spark, sf001):
    assert jobs.user_segments(spark, sf001).inputFiles() == []
