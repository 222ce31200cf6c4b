"""License notices found by templates with optional and replaceable parts.

A template is plain wording with two kinds of markup: ``[[...]]`` may be left
out, and ``<<n>>`` stands for up to n words of any kind, such as a holder's
name.  Templates compile to automata over words; a text matches where all
other wording stands exactly, whatever the case and punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.llm.tables import slices
from pagegraph.llm.words import word_hashes

# Names of license families that count wherever they stand.
NAMES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

# Wording of short notices, and of the grants that licenses open with.  A grant
# alone says nothing about the conditions behind it.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification"
    " are permitted provided that the following conditions are met",
    "cc-by-4.0": "licensed under [[a]] [[the]] [[creative commons]] cc by 4 0",
    "cc-by-nc-4.0": "licensed under [[a]] [[the]] [[creative commons]] cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under [[a]] [[the]] [[creative commons]] cc by sa 4 0",
    "gpl-2.0": "[[free software you can redistribute it and or modify it]] under the [[terms of the]]"
    " gnu general public license [[as published by the free software foundation]] [[either]]"
    " version 2",
    "gpl-3.0": "[[free software you can redistribute it and or modify it]] under the [[terms of the]]"
    " gnu general public license [[as published by the free software foundation]] [[either]]"
    " version 3",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with"
    " or without fee is hereby granted provided that the above copyright notice and this"
    " permission notice appear in all copies",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this"
    " software and associated documentation files the software to deal in the software without"
    " restriction including without limitation the rights to use copy modify merge publish"
    " distribute sublicense and or sell copies of the software",
    "reserved": "[[copyright [[c]] <<12>>]] all rights reserved",
}

_BSD_SOURCE = """
    redistribution and use in source and binary forms with or without modification are permitted
    provided that the following conditions are met
    [[1]] redistributions of source code must retain the above copyright notice this list of
    conditions and the following disclaimer
    [[2]] redistributions in binary form must reproduce the above copyright notice this list of
    conditions and the following disclaimer in the documentation and or other materials provided
    with the distribution
"""
_BSD_ADVERTISING = """
    [[3]] all advertising materials mentioning features or use of this software must display the
    following acknowledgement this product includes software developed by <<20>>
"""
_BSD_NAMES = """
    [[3]] [[4]] neither the name of <<12>> nor the names of [[its]] <<8>> contributors may be used
    to endorse or promote products derived from this software without specific prior written
    permission
"""
_BSD_DISCLAIMER = """
    this software is provided by <<12>> as is and any express or implied warranties including but
    not limited to the implied warranties of merchantability and fitness for a particular purpose
    are disclaimed in no event shall <<12>> be liable for any direct indirect incidental special
    exemplary or consequential damages including but not limited to procurement of substitute goods
    or services loss of use data or profits or business interruption however caused and on any
    theory of liability whether in contract strict liability or tort including negligence or
    otherwise arising in any way out of the use of this software even if advised of the possibility
    of such damage
"""


def _terms(name: str) -> str:
    """The terms of a long license, word by word."""
    text = files("pagegraph.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")
    return " ".join(re.findall("[a-z0-9]+", text.lower()))


# Whole licenses with their conditions and disclaimers.
TEXTS = {
    "apache-2.0-text": _terms("apache-2.0"),
    "bsd-2-clause-text": _BSD_SOURCE + _BSD_DISCLAIMER,
    "bsd-3-clause-text": _BSD_SOURCE + _BSD_NAMES + _BSD_DISCLAIMER,
    "bsd-4-clause-text": _BSD_SOURCE + _BSD_ADVERTISING + _BSD_NAMES + _BSD_DISCLAIMER,
    "gpl-2.0-text": _terms("gpl-2.0"),
    "gpl-3.0-text": _terms("gpl-3.0"),
    "isc-text": """
        permission to use copy modify and [[or]] distribute this software for any purpose with or
        without fee is hereby granted provided that the above copyright notice and this permission
        notice appear in all copies
        the software is provided as is and <<12>> [[disclaims]] [[disclaim]] all warranties with
        regard to this software including all implied warranties of merchantability and fitness in
        no event shall <<12>> be liable for any special direct indirect or consequential damages or
        any damages whatsoever resulting from loss of use data or profits whether in an action of
        contract negligence or other tortious action arising out of or in connection with the use
        or performance of this software
    """,
    "mit-text": """
        permission is hereby granted free of charge to any person obtaining a copy of this software
        and associated documentation files the software to deal in the software without restriction
        including without limitation the rights to use copy modify merge publish distribute
        sublicense and or sell copies of the software and to permit persons to whom the software is
        furnished to do so subject to the following conditions
        the above copyright notice and this permission notice [[including the next paragraph]] shall
        be included in all copies or substantial portions of the software
        the software is provided as is without warranty of any kind express or implied including but
        not limited to the warranties of merchantability fitness for a particular purpose and
        noninfringement in no event shall <<12>> be liable for any claim damages or other liability
        whether in an action of contract tort or otherwise arising from out of or in connection with
        the software or the use or other dealings in the software
    """,
}

MARKUP = re.compile(r"\[\[|\]\]|<<\d+>>|[^\s\[\]<>]+")
ANY = "<any>"
WORDS_AHEAD = 32


class Match(NamedTuple):
    """One place where a template's wording stands: words from start up to end."""

    row: int
    label: str
    is_name: bool
    start: int
    end: int


class Automaton:
    """The states of one template; state i reads ``reads[i]`` and goes to i + 1."""

    def __init__(self, template: str) -> None:
        self.reads: list[str] = []
        skips: dict[int, list[int]] = {}
        opened: list[int] = []
        for part in MARKUP.findall(template):
            if part == "[[":
                opened.append(len(self.reads))
            elif part == "]]":
                skips.setdefault(opened.pop(), []).append(len(self.reads))
            elif part.startswith("<<"):
                stop = len(self.reads) + int(part[2:-2])
                for state in range(len(self.reads), stop):
                    skips.setdefault(state, []).append(stop)
                    self.reads.append(ANY)
            else:
                self.reads.append(part)
        self.final = len(self.reads)
        # All states that are reached without reading, worked out from the end.
        self.reach = [{self.final} for _ in range(self.final + 1)]
        for state in range(self.final - 1, -1, -1):
            self.reach[state] = {state}.union(*(self.reach[to] for to in skips.get(state, [])))
        if self.final in self.reach[0]:
            raise ValueError(f"nothing is mandatory in {template!r}")

    def first_words(self) -> set[str]:
        return {self.reads[state] for state in self.reach[0]}

    def end(self, words: Iterable[str]) -> int | None:
        """How many words the longest match at the start of ``words`` takes."""
        states, longest = self.reach[0], None
        for at, word in enumerate(words):
            moved = [s + 1 for s in states if s < self.final and self.reads[s] in (word, ANY)]
            if not moved:
                break
            states = set().union(*(self.reach[s] for s in moved))
            if self.final in states:
                longest = at + 1
        return longest


class Templates:
    """Automata of many templates, found by the words they can begin with."""

    def __init__(self, names: dict[str, str], notices: dict[str, str]) -> None:
        self.longest = 0
        self.begin: dict[str, list[tuple[str, bool, Automaton]]] = {}
        known: set[str] = set()
        for is_name, templates in ((True, names), (False, notices)):
            for label, template in templates.items():
                automaton = Automaton(template)
                self.longest = max(self.longest, automaton.final)
                known |= set(automaton.reads) - {ANY}
                for word in automaton.first_words():
                    self.begin.setdefault(word, []).append((label, is_name, automaton))
        spelled = np.array(sorted(known), object)
        hashes = word_hashes(pa.array(spelled, pa.string())).hashes
        if len(hashes) != len(spelled):
            raise ValueError("a template's words may hold letters and digits only")
        order = np.argsort(hashes)
        self.hashes, self.words = hashes[order], spelled[order]
        self.starting = np.array([word in self.begin for word in self.words])

    def _ahead(self, known: np.ndarray, place: np.ndarray, at: int, stop: int) -> Iterator[str]:
        """The words from ``at`` on, a few at a time, as most matches end early."""
        for start in range(at, stop, WORDS_AHEAD):
            part = slice(start, min(start + WORDS_AHEAD, stop))
            yield from np.where(known[part], self.words[place[part]], "").tolist()

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, list[Match]]:
        """The number of words of each text, and every place of every template."""
        words = word_hashes(texts)
        counts = np.bincount(words.rows, minlength=len(texts))
        begin = np.concatenate([[0], np.cumsum(counts)])
        place = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
        known = self.hashes[place] == words.hashes
        found = []
        for at in np.flatnonzero(known & self.starting[place]):
            row = int(words.rows[at])
            stop = min(at + self.longest, begin[row + 1])
            for label, is_name, automaton in self.begin[self.words[place[at]]]:
                length = automaton.end(self._ahead(known, place, at, stop))
                if length is not None:
                    start = int(at - begin[row])
                    found.append(Match(row, label, is_name, start, start + length))
        return counts, found


FOUND_SCHEMA = """
    n_words bigint, n_base bigint, first_word bigint, last_word bigint,
    base_labels string, labels string, score double
"""


def _covered(matches: list[Match]) -> int:
    """How many words belong to at least one match."""
    total, reached = 0, 0
    for match in sorted(matches, key=lambda m: m.start):
        total += max(0, match.end - max(match.start, reached))
        reached = max(reached, match.end)
    return total


def license_notices(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    names: dict[str, str] = NAMES,
    notices: dict[str, str] = NOTICES | TEXTS,
) -> DataFrame:
    """Find license names and notices in whole texts; null counts as empty.

    Returns one row for each input row: the id, ``n_words``, ``n_base`` (places
    of ``names``), ``first_word`` and ``last_word`` (where the first and the
    last of them start, null without any), ``base_labels`` and ``labels`` (of
    the names found, and of names and notices; sorted, joined by commas), and
    ``score``, the share of the text's words that belong to such wording.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(names, notices)
        for batch in slices(batches, 1):
            counts, found = templates.matches(batch.column(1))
            by_row: dict[int, list[Match]] = {}
            for match in found:
                by_row.setdefault(match.row, []).append(match)
            lines = []
            for row, n in enumerate(counts.tolist()):
                matches = by_row.get(row, [])
                base = [m for m in matches if m.is_name]
                starts = [m.start for m in base]
                lines.append(
                    {
                        "n_words": n,
                        "n_base": len(base),
                        "first_word": min(starts, default=None),
                        "last_word": max(starts, default=None),
                        "base_labels": ",".join(sorted({m.label for m in base})),
                        "labels": ",".join(sorted({m.label for m in matches})),
                        "score": _covered(matches) / max(1, n),
                    }
                )
            out = pa.RecordBatch.from_pylist(lines, ARROW_SCHEMA)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *out.columns], ["id", *out.schema.names]
            )

    return (
        docs.select(F.col(id_column), F.col(text_column))
        .mapInArrow(run, f"id {kind}, {FOUND_SCHEMA}")
        .withColumnRenamed("id", id_column)
    )


ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
)


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License names and notices in every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return license_notices(documents, "doc_id", "text")
