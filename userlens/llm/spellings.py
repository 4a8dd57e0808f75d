"""Groups of spelling variants: words one edit apart, led by their most frequent spelling.

An edit leaves one half of a word as it is.  Words that share a first half, or a last
half read backwards, therefore meet in one group, where every word looks for its
neighbours by a scan of the sorted group.  The scan keeps the rows of the edit
matrix for the current word's characters, three cells wide.  The next word reuses the rows
of all characters it shares with the one before.  Where a row has no cell below two,
all words that start alike are skipped.

Tasks hold only a bounded part of a group at a time: large groups are dealt into
parts, and the words that look for neighbours visit each part.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby, product
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlens.operators.graph import forest_anchors
from userlens.session import work_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH, LEAST_COUNT = 5, 3
# A word is a variant of a near one that is at least so many times as frequent.
LEAD = 2
# A task holds about so many words of a group at once.
PART_WORDS = 50_000
PAIRS_PER_BATCH = 50_000


def _next_row(row: tuple[int, int, int], equal: int) -> tuple[int, int, int] | None:
    """The next row of the edit matrix, or none if all its cells exceed one.

    A row holds the distances of a word's first d characters to the other's first d - 1, d and d + 1.
    The bits of ``equal`` say which of these cells' characters the word's next one equals.
    """
    less, same, more = row
    less = min(less + (not equal & 1), same + 1, 2)
    same = min(same + (not equal & 2), less + 1, more + 1, 2)
    more = min(more + (not equal & 4), same + 1, 2)
    return (less, same, more) if min(less, same, more) < 2 else None


NEXT_ROW = {row: [_next_row(row, equal) for equal in range(8)] for row in product(range(3), repeat=3)}


def one_edit_away(word: str, listed: list[str], alike: list[int]) -> list[int]:
    """Places in ``listed`` of words that one inserted, deleted or replaced character turns into ``word``.

    ``listed`` is sorted; ``alike`` says how many first characters each of its words shares with the one before.
    """
    padded = "\0" + word + "\0\0"
    rows, found, place, n = [(2, 0, 1)], [], 0, len(listed)
    while place < n:
        other = listed[place]
        del rows[alike[place] + 1:]
        row = rows[-1]
        for depth in range(len(rows) - 1, min(len(other), len(word) + 1)):
            c = other[depth]
            row = NEXT_ROW[row][(c == padded[depth]) + 2 * (c == padded[depth + 1]) + 4 * (c == padded[depth + 2])]
            if row is None:
                place = bisect_left(listed, other[:depth + 1] + "\U0010FFFF", place + 1)
                break
            rows.append(row)
        else:
            longer = len(other) - len(word)
            if -2 < longer < 2 and row[1 - longer] == 1:
                found.append(place)
            place += 1
    return found


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, n_a, b, n_b) of near words, from rows sorted by group: first the words of the group's part, sorted, then those that search it."""
    def rows():
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    out = []
    for (_, _, backwards, half), group in groupby(rows(), key=lambda r: r[:4]):
        listed, counts, alike = [], [], []
        for *_, searches, word, n in group:
            if not searches:
                alike.append(len(commonprefix([listed[-1], word])) if listed else 0)
                listed.append(word)
                counts.append(n)
                continue
            for place in one_edit_away(word, listed, alike):
                other = listed[place]
                # Words that also share their first half meet in that group.
                if not backwards or word[-half:] != other[-half:]:
                    a, b = (word[::-1], other[::-1]) if backwards else (word, other)
                    out.append((a, n, b, counts[place]))
                    if len(other) > len(word):  # the longer word doesn't search this group
                        out.append((b, counts[place], a, n))
            if len(out) >= PAIRS_PER_BATCH:
                yield _batch(out)
                out = []
    if out:
        yield _batch(out)


def _batch(pairs: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pairs), kinds)], ["word", "n", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of ``words`` (word, n; no repeats, two characters at least) that are one edit apart, both ways round."""
    def group(shorter: Column, backwards: bool) -> Column:
        """The group of pairs whose shorter word has this length, by the half that they share."""
        half = F.floor(shorter / 2).cast("int")
        text = F.reverse("word") if backwards else F.col("word")
        return F.struct(shorter.alias("shorter"), F.left(text, shorter - half if backwards else half).alias("start"),
                        F.lit(backwards).alias("backwards"), half.alias("half"), text.alias("text"))

    length = F.length("word")
    groups = F.array(*[group(shorter, backwards) for shorter in (length, length - 1) for backwards in (False, True)])
    dealt = words.select("n", F.explode(groups).alias("g")).select("n", "g.*")
    large = dealt.groupBy("shorter", "start", "backwards").agg(F.ceil(F.count(F.lit(1)) / PART_WORDS).cast("int").alias("parts")).filter("parts > 1")
    dealt = dealt.join(large, ["shorter", "start", "backwards"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # Every word lies in one part, and searches all parts of the group where it is one of the shorter words.
    own_part = F.array(F.struct(F.pmod(F.xxhash64("text"), F.col("parts")).cast("int").alias("part"), F.lit(False).alias("searches")))
    all_parts = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(p.alias("part"), F.lit(True).alias("searches")))
    roles = F.when(F.length("text") == F.col("shorter"), F.concat(own_part, all_parts)).otherwise(own_part)
    sent = dealt.withColumn("role", F.explode(roles)).select("start", F.struct("shorter", "role.part").alias("part"), "backwards", "half",
                                                           "role.searches", "text", "n")
    order = ["start", "part", "backwards", "half", "searches", "text"]
    return (sent.repartition("start", "part", "backwards").sortWithinPartitions(*order)
            .withColumn("part", F.col("part.shorter") * 1000003 + F.col("part.part"))
            .mapInArrow(_pairs, "word string, n long, near string, near_n long"))


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      lead: float = LEAD) -> DataFrame:
    """(word, form, root, n, n_near, form_n), one row per word of at least this length and number of occurrences.

    Words are runs of Latin letters, A to Z lower-cased.  ``n`` counts a word's occurrences, and ``n_near`` the words that differ from it by
    one inserted, deleted or replaced character.  ``form`` is the most frequent of these (ties: the first by code points) if it
    occurs at least ``lead`` times as often, and ``root`` is where following the forms ends, the word itself if it has none.

    Null and empty texts have no words, every row counts, other columns are ignored, and an empty table gives an empty result.
    """
    runs = F.regexp_extract_all(F.translate(F.col(text_col).cast("string"), UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    work_dir(docs.sparkSession)
    words = (docs.select(F.explode(runs).alias("word")).filter(F.length("word") >= max(least_length, 2))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count).checkpoint())
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    leads = F.col("best.near_n") >= F.col("n") * lead
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, F.col("best.near_n")).alias("form_n")).checkpoint()
    # Forms are ever more frequent, so following them ends.
    roots = forest_anchors(found.filter("form is not null").select(F.col("word").alias("id"), F.col("form").alias("next")))
    return (found.join(roots.select(F.col("id").alias("word"), F.col("anchor").alias("root")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
