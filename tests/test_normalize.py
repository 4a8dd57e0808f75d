"""Normalization rules: each case on made-up values, idempotence, and NFC equivalence."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from userlens.functions import normalize as N

# Made-up profile values, including awkward spellings.
ROWS = [
    (1, " Ana@X.test ", unicodedata.normalize("NFD", "José Müller"), " de ", dt.date(1990, 5, 1), [" Books", "books", ""]),
    (2, "no-at-sign", "  ", "ZZ", dt.date(1900, 1, 1), None),
    (3, "a@b@c", None, "deu", dt.date(2030, 1, 1), []),
    (4, None, unicodedata.normalize("NFC", "José Müller"), None, None, ["Tea", " tea ", "Chess"]),
    (5, "@x.test", "李小龍 🐉", "", dt.date(1900, 1, 2), [None, "a"]),
    (6, "UPPER@CASE.TEST", "x" * 3000, "us ", dt.date(2025, 6, 30), ["z", "a"]),
]
SCHEMA = "user_id long, email string, display_name string, country string, birth_date date, tags array<string>"


def _normalized(df):
    return df.select("user_id", N.email("email").alias("email"), N.display_name("display_name").alias("display_name"),
                     N.country("country").alias("country"), N.birth_date("birth_date").alias("birth_date"),
                     N.tags("tags").alias("tags"))


def test_rules_on_awkward_values(spark):
    got = {r.user_id: r for r in _normalized(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got[1].email == "ana@x.test" and got[1].country == "DE" and got[1].tags == ["books"]
    assert got[1].display_name == unicodedata.normalize("NFC", "José Müller")
    assert got[2].email is None and got[2].display_name is None and got[2].country is None
    assert got[2].birth_date is None and got[2].tags == []
    assert got[3].email is None and got[3].country is None and got[3].birth_date is None
    assert got[4].tags == ["chess", "tea"] and got[4].email is None
    assert got[5].email is None and got[5].display_name == "李小龍 🐉" and got[5].country is None
    assert got[5].birth_date == dt.date(1900, 1, 2) and got[5].tags == ["a"]
    assert got[6].email == "upper@case.test" and got[6].country == "US" and len(got[6].display_name) == 3000


def test_composed_and_decomposed_names_agree(spark):
    got = {r.user_id: r.display_name for r in _normalized(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got[1] == got[4]


def test_rules_are_idempotent(spark):
    once = _normalized(spark.createDataFrame(ROWS, SCHEMA))
    twice = _normalized(once)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_section_and_path(spark):
    df = spark.createDataFrame([("/cart/17?x=1",), ("/home",), ("/",), ("/blog/a/b",)], "path string")
    got = df.select(N.section("path").alias("s"), N.path_without_query("path").alias("p")).collect()
    assert [(r.s, r.p) for r in got] == [("cart", "/cart/17"), ("home", "/home"), ("", "/"), ("blog", "/blog/a/b")]
