"""Detect short license notices in text, using fuzzy matching to tolerate misspellings.

A phrase that allows ``k`` edits is split into ``k + 1`` seeds, so every match contains at least one exact seed.
An Aho-Corasick automaton finds all seeds in a single pass, and fuzzy matching then verifies only the text around them.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from tablepulse.functions.columns import column
from tablepulse.llm.expressions import WORD_PATTERN, text_or_empty
from tablepulse.llm.tasks import map_texts, split_words


class Notice(NamedTuple):
    """A phrase that identifies a license, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# The usual names and opening words of common licenses.
NOTICES = (
    Notice("agpl", "gnu affero general public license", 3),
    Notice("apache", "apache license", 2),
    Notice("apache", "apache software license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by", 0),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("proprietary", "all rights reserved", 2),
    Notice("public-domain", "released into the public domain", 3),
)

_SCHEMA = "n_words long, notices array<struct<word:long,start:long,end:long,label:string,phrase:string,edits:int>>"


def find_notices(
    documents: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find license notices and return ``doc_id, n_words, notices`` for every row, without a shuffle.

    Texts and phrases are normalised to words separated by single spaces, with ASCII letters lowercased. Matches
    cover whole words. Each has its first ``word`` index (zero-based), its ``start`` and exclusive ``end`` in code
    points of the original text, and its ``label``, ``phrase`` and edit distance (``edits``). All exact matches are
    reported. A fuzzy match is dropped in favour of an overlapping match of the same phrase with fewer edits, with
    ties going to the earlier match.

    Null text is treated as empty. Ids are passed through, so they may be null or duplicated. Other columns are ignored.
    """
    scanner = NoticeScanner(notices)
    passthrough_cols = {"doc_id": column(id_col)}
    return map_texts(
        documents,
        passthrough_cols,
        text_or_empty(text_col),
        lambda texts: map(scanner.scan, texts),
        _SCHEMA,
    )


class NoticeScanner:
    """Scans text for notices using a seed automaton and fuzzy regex patterns."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self.notices = [
            notice._replace(phrase=b" ".join(split_words(notice.phrase)).decode())
            for notice in notices
        ]
        if not notices or not all(
            0 <= notice.max_edits < len(notice.phrase) for notice in self.notices
        ):
            raise ValueError(
                "give at least one notice, each with more characters than edits"
            )
        self.patterns = [
            [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(max_edits + 1)
            ]
            for _, phrase, max_edits in self.notices
        ]
        self.seeds = ahocorasick.Automaton()
        for index, (_, phrase, max_edits) in enumerate(self.notices):
            seed_boundaries = [
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in itertools.pairwise(seed_boundaries):
                self.seeds.add_word(
                    phrase[start:end],
                    [*self.seeds.get(phrase[start:end], []), (index, end)],
                )
        self.seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the text's word count and its matches sorted by position."""
        words = split_words(text)
        normalised = b" ".join(words).decode()
        candidates = {
            (index, last + 1 - end)
            for last, entries in self.seeds.iter(normalised)
            for index, end in entries
        }
        matches = {
            match
            for index, start in candidates
            for match in self._verified(normalised, index, start)
        }
        if not matches:
            return len(words), []
        normalised_starts = [
            word.start() for word in regex.finditer(WORD_PATTERN, normalised)
        ]
        original_spans = [word.span() for word in regex.finditer(WORD_PATTERN, text)]
        results = []
        for edits, start, end, index in _drop_overlapping_matches(matches):
            first, last = (
                bisect.bisect_left(normalised_starts, start),
                bisect.bisect_left(normalised_starts, end) - 1,
            )
            label, phrase, _ = self.notices[index]
            results.append(
                (
                    first,
                    original_spans[first][0],
                    original_spans[last][1],
                    label,
                    phrase,
                    edits,
                )
            )
        return len(words), sorted(results)

    def _verified(
        self, normalised: str, index: int, expected_start: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield matches around a seed. Shifting a boundary from its expected offset costs one edit per character."""
        _, phrase, max_edits = self.notices[index]
        patterns = self.patterns[index]
        expected_end = expected_start + len(phrase)
        for start in range(
            max(expected_start - max_edits, 0),
            min(expected_start + max_edits + 1, len(normalised)),
        ):
            if start and normalised[start - 1] != " ":
                continue
            edit_budget = max_edits - abs(start - expected_start)
            for end in range(
                max(expected_end - edit_budget, start + 1),
                min(expected_end + edit_budget, len(normalised)) + 1,
            ):
                if (end == len(normalised) or normalised[end] == " ") and patterns[
                    -1
                ].fullmatch(candidate := normalised[start:end]):
                    edits = next(
                        count
                        for count, pattern in enumerate(patterns)
                        if pattern.fullmatch(candidate)
                    )
                    yield edits, start, end, index


def _drop_overlapping_matches(
    matches: set[tuple[int, int, int, int]],
) -> Iterator[tuple[int, int, int, int]]:
    covered_by_notice: dict[int, set[int]] = {}
    for edits, start, end, index in sorted(matches):
        covered_offsets = covered_by_notice.setdefault(index, set())
        if not edits or covered_offsets.isdisjoint(range(start, end)):
            covered_offsets.update(range(start, end))
            yield edits, start, end, index
