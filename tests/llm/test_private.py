"""Personal data against Python's regular expressions."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from pyspark.sql import functions as F

from tests.llm.cases import documents, no_documents, odd_documents
from userlens.llm.private import document_private_data, find_private_data, passes_luhn, passes_mod_97


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def plain_spans(text: str) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, good) in PLAIN.items()
            for m in re.finditer(pattern, text) if good(m[0])]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents_match_plain_expressions(spark, request, folder):
    base = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    found = 0
    for row in document_private_data(spark, base).collect():
        spans = plain_spans(texts[row.doc_id])
        found += len(spans)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in PLAIN] == [sum(s.startswith(k) for s in spans) for k in PLAIN]
        assert set(spans) <= set(row.spans.split(",") if row.spans else [])
    assert found


# Invented addresses, numbers and accounts.
TRICKY = ["a@b.c_d@e.f g@h", "é😀 +1 (555) 010-9999, x@y.zz", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.255 1.2.3", "4111 1111-1111 1111 0",
          "4111111111111111", "+1 2 3", "a@@b.c", "@b.c a@b..c a@-.-", "1.2.3.4444.1.1.1.1", "+1234567890123456 +12 345 678 9 ", "-1-2-3"]


def test_tricky_texts(spark):
    kinds = list(PLAIN)
    for row in find_private_data(documents(spark, *TRICKY)).collect():
        assert [f"{k}:{s.start}:{s.end}" for k in kinds for s in row[k]] == plain_spans(TRICKY[row.doc_id - 1])


def test_long_runs_take_linear_time(spark):
    texts = ["a" * 300_000, "1" * 300_000, "1 " * 150_000, "1." * 150_000, "+1" + " " * 300_000, "a.b-" * 75_000 + "@"]
    assert find_private_data(documents(spark, *texts)).select(F.size("email") + F.size("card")).count() == len(texts)


def test_checksums_and_context(spark):
    row = spark.range(1).select(
        passes_luhn(F.lit("4111111111111111")), passes_luhn(F.lit("4111111111111112")),
        passes_mod_97(F.lit("GB82 WEST 1234 5698 7654 32")), passes_mod_97(F.lit("GB82 WEST 1234 5698 7654 33"))).first()
    assert tuple(row) == (True, False, True, False)
    docs = documents(spark, "Her SSN is 123-45-6789.", "Part 123-45-6789.", "IBAN GB82 WEST 1234 5698 7654 32, GB82 WEST 1234 5698 7654 33")
    one, two, three = find_private_data(docs).orderBy("doc_id").collect()
    assert [tuple(s)[:2] for s in one.ssn] == [(11, 22)] and two.ssn == []
    assert [tuple(s) for s in three.iban] == [(5, 32, 1.0)]


def test_accounts_end_where_the_number_does(spark):
    # Accounts from public examples of the format, in sentences made up for the test.
    accounts = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "MT84MALT011000012345MTLCAST001S"]
    texts = [f"IBAN {a}{behind}" for a in accounts for behind in (" Bitte zahlen", " BIC COBADEFFXXX", " I paid", " 2024-01-01", " 7", ".", "")]
    rows = find_private_data(documents(spark, *texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [(s.start, s.end) for s in row.iban] == [(5, 5 + len(accounts[(row.doc_id - 1) // 7]))]


def test_context_holds_for_a_whole_list(spark):
    # Numbers made up for the test.
    numbers = [f"{n}-45-6789" for n in range(123, 133)]
    texts = ["SSN: " + ", ".join(numbers), "Social security numbers\n" + "\n".join(f"{i}. Ann Lee {n}" for i, n in enumerate(numbers)),
             "SSN 123-45-6789 and, as it was typed wrongly at first, 124-45-6789.",
             "SSN: 123-45-6789. This sentence is about something else. Part 124-45-6789.", "Parts " + ", ".join(numbers)]
    rows = find_private_data(documents(spark, *texts)).orderBy("doc_id").collect()
    assert [len(r.ssn) for r in rows] == [10, 10, 2, 1, 0]
    assert [texts[0][s.start:s.end] for s in rows[0].ssn] == numbers
    (row,) = find_private_data(documents(spark, "ann@mail.example, bob@post.example")).collect()
    assert [s.score for s in row.email] == [0.7, 0.7]


def test_odd_rows_and_empty_table(spark):
    assert find_private_data(odd_documents(spark)).filter(F.size("email") == 0).count() == 11
    assert find_private_data(no_documents(spark)).collect() == []


def test_a_text_with_very_many_addresses_takes_time_in_proportion(spark):
    """The addresses are made up.  Copying all earlier spans for each new one took a minute for 40,000."""
    n = 100_000
    started = time.monotonic()
    row = find_private_data(documents(spark, "a@example.org " * n)).select(F.size("email").alias("n"), F.element_at("email", -1).alias("last")).first()
    assert (row.n, row.last.start, row.last.end) == (n, 14 * (n - 1), 14 * n - 1)
    assert time.monotonic() - started < 60
