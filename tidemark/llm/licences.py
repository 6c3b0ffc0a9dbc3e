"""Finds licence notices and identifier tags, and evaluates licence expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that are counted, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices that add a label without being counted.
NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "all rights reserved": "proprietary",
}
#: The tag that introduces a licence expression, as words.
TAG = "spdx license identifier"
#: Identifiers in expressions that have a label above.
IDENTIFIERS = {"mit": "mit", "apache-2.0": "apache-2", "gpl-2.0": "gpl-2", "gpl-3.0": "gpl-3", "cc-by-nc-4.0": "cc-by-nc"}
#: Labels whose texts may be used, for the score and for choices in expressions.
PERMISSIVE = {"mit", "apache-2", "bsd", "bsd-2-clause", "bsd-3-clause", "isc", "cc0-1.0", "unlicense", "zlib"}

#: Maps A-Z to a-z and every other ASCII character but digits to a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_BINDS = {"or": 1, "and": 2, "with": 3}
_EXPRESSION = re.compile(r"[ \t]*:?[ \t]*([^\r\n]*)")
_TOKENS = re.compile(r"[()]|[\w.+-]+")


def evaluate(expression: str) -> tuple[set[str], bool]:
    """The labels a licence expression names, and whether it permits free use.

    ``with`` binds more tightly than ``and``, and ``and`` than ``or``. All sides
    of ``and`` must permit use, one of ``or``; an exception after ``with`` leaves
    the licence as it is. Reading stops where the text is no expression."""
    operators: list[str] = []
    values: list[tuple[set[str], bool]] = []

    def apply() -> None:
        operator = operators.pop()
        (more, right), (labels, left) = values.pop(), values.pop()
        if operator == "with":
            values.append((labels, left))
        else:
            values.append((labels | more, left and right if operator == "and" else left or right))

    operand_next = True
    for token in _TOKENS.findall(expression.lower()):
        if operand_next and token == "(":
            operators.append(token)
        elif operand_next and token != ")" and token not in _BINDS:
            name = token.rstrip(".").removesuffix("-only").removesuffix("-or-later").rstrip("+")
            label = IDENTIFIERS.get(name, name)
            values.append(({label}, label in PERMISSIVE))
            operand_next = False
        elif not operand_next and token in _BINDS:
            while operators and operators[-1] != "(" and _BINDS[operators[-1]] >= _BINDS[token]:
                apply()
            operators.append(token)
            operand_next = True
        elif not operand_next and token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
    if operand_next:  # an operator without a right side, or nothing at all
        while operators and operators[-1] == "(":
            operators.pop()
        operators = operators[:-1]
    while operators:
        apply() if operators[-1] != "(" else operators.pop()
    return values[-1] if values else (set(), False)


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**PHRASES, **NOTICES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _scan(text: str, automaton: ahocorasick.Automaton) -> tuple:
    words = text.encode().translate(WORD_BYTES).split()
    # Non-ASCII bytes stand for one character each here: places are counted in words.
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    places, base, labels, permits, choices = [], set(), set(), 0, 0
    tagged = False
    for end, phrase in automaton.iter(line):
        if phrase in PHRASES:
            places.append(end - len(phrase))
            base.add(PHRASES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            labels.add(NOTICES[phrase])
    for m in re.finditer(r"spdx[^A-Za-z0-9]license[^A-Za-z0-9]identifier", text, re.IGNORECASE) if tagged else ():
        named, permitted = evaluate(_EXPRESSION.match(text, m.end())[1])
        labels |= named
        choices += 1
        permits += permitted
    labels |= base
    free = len([x for x in labels if x in PERMISSIVE]) / len(labels) if labels else 0.0
    score = permits / choices if choices and not base else free
    # Words are counted up to two places only, so that many notices cost no more than one.
    first, last = (line.count(" ", 0, pick(places)) - 1 if places else None for pick in (min, max))
    return (len(words), len(places), first, last,
            ",".join(sorted(base)), ",".join(sorted(labels)), score)


SCANNED = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double")


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences that each document names.

    Words are runs of ASCII letters and digits and of any other characters
    outside ASCII, in lower case. ``n_base`` counts all places of the phrases in
    PHRASES, ``first_word`` and ``last_word`` are where the first and last of
    them start (null if there is none). ``labels`` adds what NOTICES and
    ``SPDX-License-Identifier`` expressions name. ``score`` is how freely the
    text may be used as far as its notices say: 0 for none or no permissive
    licence, 1 if all are. Null texts are empty; rows with repeated or null ids
    are scanned like others; other columns are ignored."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        kinds = (pa.int64(),) * 5 + (pa.string(), pa.string(), pa.float64())
        names = [x.split()[0] for x in SCANNED.split(", ")]
        for batch in batches:
            rows = [(name, *_scan(body.as_py() or "", automaton))
                    for name, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(scan, SCANNED)
