"""Licence scan of documents.

Texts are reduced to lower-case words.  One Aho-Corasick automaton finds all
notice phrases and the identifier tag in a single pass over them.  The
expression behind an identifier tag, such as ``MIT OR (Apache-2.0 AND
BSD-3-Clause)``, is read by a shunting-yard parser, which also says how free
the reader is in choosing: ``OR`` takes the more permissive side and ``AND``
the less permissive one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.llm.tables import read

# Notice phrases, as lower-case words, and the label that each stands for.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Names of licences, and notices which need not name the licence in full.
MORE_PHRASES = {
    "mit license": "mit", "mit licensed": "mit", "expat license": "mit", "x11 license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache software license": "apache", "apache license 2": "apache-2", "apache license v2": "apache-2", "apache 2 0 license": "apache-2",
    "bsd license": "bsd", "bsd licensed": "bsd", "bsd style license": "bsd", "bsd 2 clause license": "bsd",
    "bsd 3 clause license": "bsd", "2 clause bsd": "bsd", "3 clause bsd": "bsd", "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc", "permission to use copy modify and or distribute this software for any purpose": "isc",
    "boost software license": "boost", "zlib license": "zlib", "the unlicense": "unlicense",
    "free and unencumbered software released into the public domain": "unlicense", "dedicated to the public domain": "public-domain",
    "python software foundation license": "psf", "postgresql license": "postgresql", "artistic license": "artistic",
    "sil open font license": "ofl",
    "gnu general public license": "gpl", "gnu public license": "gpl", "gnu gpl": "gpl", "gpl v2": "gpl", "gpl v3": "gpl",
    "gplv2": "gpl", "gplv3": "gpl", "gpl version 2": "gpl", "gpl version 3": "gpl", "gpl license": "gpl", "under the gpl": "gpl",
    "gnu lesser general public license": "lgpl", "gnu library general public license": "lgpl", "gnu lgpl": "lgpl",
    "lgpl v2": "lgpl", "lgpl v3": "lgpl", "lgplv2": "lgpl", "lgplv3": "lgpl", "under the lgpl": "lgpl",
    "gnu affero general public license": "agpl", "gnu agpl": "agpl", "agpl v3": "agpl", "agplv3": "agpl", "under the agpl": "agpl",
    "gnu free documentation license": "gfdl", "server side public license": "sspl",
    "mozilla public license": "mpl-2.0", "eclipse public license": "epl", "european union public licence": "eupl",
    "common development and distribution license": "cddl", "business source license": "busl",
    "creative commons zero": "cc0", "cc0 1 0 universal": "cc0",
    "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc by nc sa": "cc-by-nc-sa", "cc by nc nd": "cc-by-nc-nd",
    "attribution sharealike": "cc-by-sa", "attribution noderivatives": "cc-by-nd", "attribution noncommercial": "cc-by-nc",
    "attribution non commercial": "cc-by-nc", "creative commons attribution license": "cc-by",
    **{f"{name} {version}": "cc-by" for name in ("cc by", "creative commons attribution") for version in ("2 0", "2 5", "3 0", "4 0")},
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
# How freely a text under the licence may be used, from 0 to 1, by the label's first part.
PERMISSIVE = {"mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "boost": 1.0, "bsl": 1.0, "zlib": 1.0, "psf": 1.0, "postgresql": 1.0,
              "cc0": 1.0, "unlicense": 1.0, "public": 1.0, "artistic": 0.8, "ofl": 0.8, "mpl": 0.6, "epl": 0.6, "cddl": 0.6,
              "lgpl": 0.5, "eupl": 0.4, "gpl": 0.3, "gfdl": 0.3, "agpl": 0.2, "sspl": 0.1, "busl": 0.1, "proprietary": 0.0}
UNKNOWN = 0.4
NON_COMMERCIAL = 0.1

_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
_TAG_TEXT = re.compile(r"spdx[^0-9a-z\x80-\U0010ffff]+license[^0-9a-z\x80-\U0010ffff]+identifier\s*:?[ \t]*([^\r\n]*)", re.I)
_TOKEN = re.compile(r"\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def permissiveness(label: str) -> float:
    if "-nc" in label:
        return NON_COMMERCIAL
    return PERMISSIVE.get(label.split("-")[0], 0.9 if label.startswith("cc-by") else UNKNOWN)


def evaluate_expression(text: str) -> tuple[set[str], float] | None:
    """(labels, permissiveness) of the licence expression that ``text`` begins with; None if there is none.

    ``WITH`` binds an exception to its licence, ``AND`` binds closer than
    ``OR``.  The expression ends at the first token that cannot continue it;
    brackets left open are closed there.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(left)
        else:
            values.append((left[0] | right[0], (max if operator == "or" else min)(left[1], right[1])))

    operand_next, end = True, 0
    for token in _TOKEN.finditer(text):
        if text[end:token.start()].strip():
            break
        word, end = token[0].lower(), token.end()
        if operand_next and word == "(":
            waiting.append(word)
        elif operand_next and word != ")" and word not in _PRECEDENCE:
            label = word.rstrip(".:")
            values.append(({label}, permissiveness(label)))
            operand_next = False
        elif not operand_next and word in _PRECEDENCE:
            while waiting and _PRECEDENCE.get(waiting[-1], 0) >= _PRECEDENCE[word]:
                apply()
            waiting.append(word)
            operand_next = True
        elif not operand_next and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand_next:  # an operator or an opening bracket without what should follow
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    while waiting:
        apply() if waiting[-1] != "(" else waiting.pop()
    return values[0] if values else None


def _automaton(phrases: Mapping[str, tuple[str, bool]]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, (label, base) in phrases.items():
        key = f" {b' '.join(phrase.encode().translate(_WORD_BYTES).split()).decode('latin-1')} "
        found.add_word(key, (len(key), label, base))
    found.make_automaton()
    return found


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of one text."""
    words = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, scores, at, word = [], set(), set(), [], 0, 0
    for end, (length, label, is_base) in sorted(automaton.iter(line), key=lambda hit: hit[0] - hit[1][0]):
        if label == TAG:
            continue
        if is_base:
            begin = end - length + 1
            word, at = word + line.count(" ", at, begin), begin
            starts.append(word)
            base.add(label)
        labels.add(label)
        scores.append(permissiveness(label))
    if any(label == TAG for _, (_, label, _) in automaton.iter(line)):
        for tag in _TAG_TEXT.finditer(text):
            if value := evaluate_expression(tag[1]):
                labels |= value[0]
                scores.append(value[1])
    return (len(words), len(starts), starts[0] if starts else None, starts[-1] if starts else None,
            ",".join(sorted(base)), ",".join(sorted(labels)), min(scores) if scores else UNKNOWN)


SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double")


def _scan_batches(batches: Iterator[pa.RecordBatch], phrases: dict, more: dict) -> Iterator[pa.RecordBatch]:
    automaton = _automaton({TAG: (TAG, False), **{p: (x, False) for p, x in more.items()},
                            **{p: (x, True) for p, x in phrases.items()}})
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    for batch in batches:
        columns = zip(*(scan_text(t.as_py(), automaton) for t in batch.column(1))) if batch.num_rows else [[]] * 7
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                         ["id", *names])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Mapping[str, str] = PHRASES, more_phrases: Mapping[str, str] = MORE_PHRASES) -> DataFrame:
    """Licences named in each text, one row per row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, A-Z in
    lower case.  ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` count the places of ``phrases``, overlapping ones
    included; ``labels`` adds those of ``more_phrases`` and of identifier
    tags.  ``score`` is how freely the text may be used, from 0 to 1: the
    strictest notice decides, and a text without a notice gets 0.4.

    A null text counts as empty: no words, no labels.  Other columns are
    ignored, repeated rows are scanned each for itself, and an empty table
    gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(partial(_scan_batches, phrases=dict(phrases), more=dict(more_phrases)), f"id {kind}, {SCHEMA}")
            .withColumnRenamed("id", id_col))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices and tags of all documents."""
    return scan_licenses(read(spark, base_dir, "documents"))
