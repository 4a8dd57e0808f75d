"""Near-duplicate profiles, section sequences, revenue credit, takeovers, published figures and the search index."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata
from collections import Counter
from decimal import Decimal
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, duck_rows
from userlens import jobs
from userlens.plans import attribution, duplicates, profiles, release, search, sequences, sql, takeovers
from userlens.session import job_dir

CASES = [
    (jobs.section_revenue_attribution, attribution.SECTION_REVENUE_ATTRIBUTION_SQL),
    (jobs.account_takeover_suspects, takeovers.ACCOUNT_TAKEOVER_SUSPECTS_SQL),
    (jobs.demographics_release, release.DEMOGRAPHICS_RELEASE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, query):
    base = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, base), query, base)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    """Made-up names and places with up to three random edits each, repeated ones and very short ones among them."""
    dice = random.Random(5)

    def changed(text: str, most: int) -> str:
        for _ in range(dice.randint(0, most)):
            at, kind = dice.randint(0, len(text)), dice.random()
            text = text[:at] + (dice.choice("abé王") if kind < 0.7 else "") + text[at + (kind > 0.3):]
        return text

    names = ["Anna Lindqvist", "anna lind", "Ann", "Li", "王伟", "abcd", "abcde", "Zoë Abbadia-Wilhelmsen", "aaaaaaaaaa", "x" * 900]
    places = [("Lisk", "10115"), ("Lisk", "10117"), ("Porto Sella", "1")]
    rows = [(None, "Lisk", "1", None), ("Anna", None, "1", None), ("Anna", " ", "1", None)]
    for _ in range(420):
        city, postcode = dice.choice(places)
        rows.append((changed(dice.choice(names), 3), changed(city, 1), postcode, dice.choice([None, "a@example.org", "b@example.org"])))
    rows = [(i, name or None, (None, city, postcode), email) for i, (name, city, postcode, email) in enumerate(rows)]
    df = spark.createDataFrame(rows, "user_id long, display_name string, address struct<street:string,city:string,postcode:string>, email string")
    want = set()
    filled = [(i, n.lower(), f"{a[1].strip()} {a[2]}".lower(), e) for i, n, a, e in rows if n and a[1] and a[1].strip()]
    for (i, n, p, e), (j, m, q, f) in combinations(filled, 2):
        if (e is None or e != f) and abs(len(n) - len(m)) <= 2 and edits(p, q) <= 1:
            distance = edits(n, m)
            if distance <= min(2, max(len(n), len(m)) // 5):
                want.add((i, j, distance, edits(p, q)))
    got = [tuple(r) for r in duplicates.near_duplicate_profiles(df).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len({r[2:] for r in want}) == 6


def test_near_duplicate_candidates_carry_no_texts(spark):
    texts = spark.createDataFrame([(1, "ann archer", "ely 1", "ely 2")], "id long, name string, place string, other_place string")
    for rows in (duplicates._name_searches(texts), duplicates._name_pieces(texts)):
        assert rows.dtypes == [("id", "bigint"), ("_key", "bigint")] and rows.count() > 1


def test_near_duplicates_in_the_tables(spark, odd):
    found = jobs.near_duplicate_profiles(spark, odd)
    assert found.columns == ["user_id", "other_user_id", "name_distance", "place_distance"]
    assert found.filter("user_id >= other_user_id").count() == 0


def contained(sections: list[str]) -> set[tuple[str, ...]]:
    found = {()}
    for section in sections:
        found |= {f + (section,) for f in found}
    return {f for f in found if len(f) > 1}


def frequent(sessions: list[list[str]], enough: int) -> dict[str, tuple[int, int, float]]:
    counts = Counter(s for session in sessions for s in contained(session))
    return {"/".join(s): (len(s), n, n / len(sessions)) for s, n in counts.items() if n >= enough}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sequences_match_all_subsequences(spark, request, folder):
    base = request.getfixturevalue(folder)
    _, rows = duck_rows(f"""WITH {sql.CLEAN_ACTIVITY}
        SELECT list(regexp_extract(path, '^/*([^/?]*)', 1) ORDER BY ts, activity_id) FROM clean
        WHERE kind = 'page_view' AND session_id IS NOT NULL GROUP BY session_id""", base)
    want = frequent([r[0] for r in rows], max(10, -(-len(rows) // 100)))
    got = jobs.frequent_section_sequences(spark, base).collect()
    assert {r.sequence: (r.length, r.n_sessions, r.support) for r in got} == want and len(got) == len(want)


def test_long_sessions_are_shortened_without_loss(spark):
    """Made-up sessions: most have up to 5 views, three have 14 within two hours, and one repeats two sections 20,000 times."""
    dice = random.Random(2)
    sessions = [[dice.choice("abc") for _ in range(n)] for n in [5] * 12 + [3] * 20 + [14] * 3] + [list("ab") * 20_000 + ["c"]]
    start = dt.datetime(2025, 3, 1)
    rows = [(f"s{i}", start + dt.timedelta(seconds=k * (500 if len(s) < 20 else 1)), k, "page_view", f"/{x}/1")
            for i, s in enumerate(sessions) for k, x in enumerate(s)]
    events = spark.createDataFrame(rows, "session_id string, ts timestamp, activity_id long, kind string, path string")
    # No frequent sequence is longer than 5, so the first and last views of the longest session do.
    want = frequent(sessions[:-1] + [list("ab") * 6 + ["c"]], 10)
    got = sequences.frequent_section_sequences(events, Decimal("0.01"), 10)
    assert {r.sequence: (r.length, r.n_sessions, r.support) for r in got.collect()} == want
    views = events.select("session_id", F.unix_micros("ts").alias("micros"), "activity_id", F.substring("path", 2, 1).alias("section"))
    kept = sequences.shortened_sessions(views.filter(f"session_id = 's{len(sessions) - 1}'"), 5)
    assert kept.count() < 200
    assert sequences.frequent_section_sequences(events.limit(0)).count() == 0


def test_index_holds_every_word(spark, odd):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW profile_changes AS SELECT * FROM '{odd}/profile_changes.parquet'")
    want = Counter()
    for user, name, city, email in con.sql(f"SELECT user_id, display_name, address.city, email FROM ({profiles.NORMALIZE_PROFILES_SQL})").fetchall():
        for field, text in (("name", name), ("city", city)):
            plain = "".join(c for c in unicodedata.normalize("NFKD", text or "") if not unicodedata.category(c).startswith("M")).lower()
            want.update((t, field, user) for t in re.findall(r"[^\W_]+", plain))
        want.update([(email, "email", user)] if email else [])
    users = Counter((term, field) for term, field, _ in want)
    index = jobs.profile_search_index(spark, odd)
    got = {(r.term, r.field, r.user_id): (r.n_occurrences, r.n_users) for r in index.collect()}
    assert got == {key: (n, users[key[:2]]) for key, n in want.items()} and index.count() == len(want)

    term = users.most_common(1)[0][0][0]
    own = search.users_with_term(spark, job_dir(spark, "profile_search_index", odd), term)
    assert own.count() == index.filter(F.col("term") == term).count()
    assert own.select("_metadata.file_path").distinct().count() < index.select("_metadata.file_path").distinct().count()


def test_accents_and_case_do_not_change_words(spark):
    texts = ["Zoë  O'Brien-Łask 2", "ZOË o’brien—łask ２", "王伟", "—", ""]
    got = [r.w for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(search.words(F.col("t")).alias("w")).collect()]
    assert got == [["zoe", "o", "brien", "łask", "2"]] * 2 + [["王伟"], [], []]
