"""Detect short license notices with fuzzy matching.

A notice that allows k edits is split into k + 1 seeds. The edits cannot affect every seed, so each
occurrence contains at least one exactly. A single Aho-Corasick pass finds the seeds of all notices,
and only the few words around each seed are verified with the ``regex`` library's fuzzy matching.

Texts and notices are normalized to words separated by single spaces. A word is a run of ASCII
letters, digits and non-ASCII characters. Only ASCII letters are matched case-insensitively.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from topicferry.llm.tasks import with_text_fields


class Notice(NamedTuple):
    """A phrase that indicates a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


CORE_NOTICES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license", 2),
    Notice("reserved", "all rights reserved", 2),
)

# Names and opening phrases of common licenses, plus "all rights reserved" in other languages.
NOTICES = (
    *CORE_NOTICES,
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("apache", "licensed under the apache", 2),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nd", "attribution noderivatives", 2),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1 0"),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "alle rechte vorbehalten", 2),
    Notice("reserved", "todos los derechos reservados", 2),
    Notice("reserved", "tous droits réservés", 2),
)

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

_SCAN_SCHEMA = (
    "n_words long, notices array<struct<start: long, end: long, word: long, label: string, "
    "phrase: string, edits: int>>, license_labels array<string>, license_score double"
)


class Occurrence(NamedTuple):
    """A matched notice, with its code point offsets (end exclusive) and first word's index."""

    start: int
    end: int
    word: int
    label: str
    phrase: str
    edits: int


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``notices``, ``license_labels`` and ``license_score``, without a shuffle.

    ``notices`` lists every ``Occurrence`` in the text, sorted by position. Matches cover whole
    words. Exact matches are always kept; among overlapping matches of the same notice, a fuzzy one
    is dropped in favor of one with fewer edits, or the earlier one on a tie. Labels are distinct
    and sorted. The score is the fraction of unedited characters in the best match.

    Texts with no notice, including null and empty ones, get empty lists and a score of 0.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    finder = NoticeFinder(notices)

    def scan_text(text: str) -> tuple:
        n_words, occurrences = finder.find(text)
        score = max(
            (1 - hit.edits / len(hit.phrase) for hit in occurrences), default=0.0
        )
        return n_words, occurrences, sorted({hit.label for hit in occurrences}), score

    return with_text_fields(docs, _SCAN_SCHEMA, scan_text, text_col)


class NoticeFinder:
    """Finds notices using an Aho-Corasick seed index and regex verification."""

    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("Give at least one notice.")
        self._patterns, seed_index = {}, defaultdict(list)
        for raw_notice in notices:
            notice = raw_notice._replace(
                phrase=_normalize_text(raw_notice.phrase).strip(" ")
            )
            phrase_len, num_seeds = len(notice.phrase), notice.max_edits + 1
            if not 0 < num_seeds <= phrase_len:
                raise ValueError(
                    f"{raw_notice.phrase!r} cannot take {raw_notice.max_edits} edits."
                )
            exact = regex.escape(notice.phrase)
            fuzzy = [f"(?:{exact}){{e<={edits}}}" for edits in range(1, num_seeds)]
            self._patterns[notice] = [
                regex.compile(pattern) for pattern in (exact, *fuzzy)
            ]
            boundaries = [phrase_len * n // num_seeds for n in range(num_seeds + 1)]
            for start, end in zip(boundaries, boundaries[1:]):
                seed_index[notice.phrase[start:end]].append((notice, end))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def find(self, text: str) -> tuple[int, list[Occurrence]]:
        """Return the text's word count and notice occurrences."""
        normalized = _normalize_text(text)
        candidates = {
            (start, end, notice)
            for last_index, entries in self._seeds.iter(normalized)
            for notice, seed_end in entries
            for start, end in _iter_candidate_spans(
                normalized, last_index + 1 - seed_end, notice
            )
        }
        verified = sorted(
            (edits, start, end, notice)
            for start, end, notice in candidates
            if (edits := self._fewest_edits(notice, normalized[start:end])) is not None
        )
        return normalized.count(" ") - 1, (
            _resolve_occurrences(text, normalized, verified) if verified else []
        )

    def _fewest_edits(self, notice: Notice, candidate: str) -> int | None:
        patterns = self._patterns[notice]
        return next(
            (edits for edits, p in enumerate(patterns) if p.fullmatch(candidate)), None
        )


def _normalize_text(text: str) -> str:
    """Return the lowercased words, separated and surrounded by single spaces."""
    return b" ".join(
        [b"", *text.encode().translate(_BYTE_NORMALIZATION_TABLE).split(), b""]
    ).decode()


def _iter_candidate_spans(
    normalized: str, start: int, notice: Notice
) -> Iterator[tuple[int, int]]:
    """Yield word-aligned spans with ends within ``max_edits`` of the offsets the seed implies."""

    def find_nearby_spaces(offset: int) -> list[int]:
        window = range(max(offset - notice.max_edits, 0), offset + notice.max_edits + 1)
        return [index for index in window if normalized.startswith(" ", index)]

    for left_space in find_nearby_spaces(start - 1):
        for right_space in find_nearby_spaces(start + len(notice.phrase)):
            if left_space < right_space:
                yield left_space + 1, right_space


def _resolve_occurrences(
    text: str, normalized: str, verified: list[tuple]
) -> list[Occurrence]:
    """Resolve overlaps among matches sorted best first, and map them to original text offsets."""
    spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    word_index_by_offset = {
        space.start(): n for n, space in enumerate(re.finditer(" ", normalized))
    }
    matched_words, occurrences = defaultdict(set), []
    for edits, start, end, notice in verified:
        word_indexes = range(word_index_by_offset[start - 1], word_index_by_offset[end])
        if edits == 0 or matched_words[notice].isdisjoint(word_indexes):
            matched_words[notice].update(word_indexes)
            location = (
                spans[word_indexes[0]][0],
                spans[word_indexes[-1]][1],
                word_indexes[0],
            )
            occurrences.append(
                Occurrence(*location, notice.label, notice.phrase, edits)
            )
    return sorted(occurrences)
