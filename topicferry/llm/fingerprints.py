"""Document fingerprints based on polynomial prefix hashes.

Entry i of a text's prefix array is the sum of ``(code point + 1) * base ** position`` over its
first i code points, modulo a prime. Two entries give the hash of any span, so spans are compared in
constant time, and binary search finds the longest common extension from any two positions.

Using two moduli puts the accidental collision probability at about 1 in 2 ** 64. The bases are
fixed so that stored fingerprints stay comparable; they do not resist adversarial collisions.

All functions treat null text as empty, preserve duplicate rows, return empty output for empty
input, use zero-based code point offsets, and run without a shuffle.
"""

from bisect import bisect_left
from collections.abc import Callable, Mapping
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from topicferry.llm.tasks import with_text_fields

# The two largest primes below 2 ** 32, each with its base.
_MODULI = (4_294_967_291, 4_294_967_279)
_BASES = (2_654_435_761, 2_246_822_519)

_BLOCK_SIZE = 2**16
_COMPARISON_SCHEMA = (
    "struct<fingerprint: string, prefix: long, suffix: long, likeness: double>"
)


class PrefixHashes:
    """Prefix hash arrays for one text, using 16 bytes per code point."""

    def __init__(self, text: str):
        self.length = len(text)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        sums = np.zeros((len(_MODULI), self.length + 1), np.uint64)
        for start in range(0, self.length, _BLOCK_SIZE):
            block = code_points[start : start + _BLOCK_SIZE] + np.uint64(1)
            for row, modulus, base, powers in zip(
                sums, _MODULI, _BASES, _compute_block_powers()
            ):
                terms = block * powers[: len(block)]
                if start:
                    terms = terms % modulus * pow(base, start, modulus)
                row[start + 1 : start + 1 + len(block)] = (
                    terms - terms // modulus * modulus
                )
        # Terms are 32-bit, so their sums fit in 64 bits and the modulus can be applied on read.
        self._lanes = [memoryview(row) for row in np.cumsum(sums, axis=1, out=sums)]

    def fingerprint(self, start: int = 0, end: int | None = None) -> str:
        """Return a position-independent, 24-digit hex fingerprint of a span or the whole text."""
        end = self.length if end is None else end
        if not 0 <= start <= end <= self.length:
            raise ValueError(f"The text has no span from {start} to {end}.")
        hashes = (
            (sums[end] - sums[start]) * pow(base, -start, modulus) % modulus
            for sums, modulus, base in zip(self._lanes, _MODULI, _BASES)
        )
        return "".join(f"{part:08x}" for part in (end - start, *hashes))

    def spans_equal(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Return whether the spans of ``length`` at these offsets are both in bounds and equal."""
        max_length = min(self.length - start, other.length - other_start)
        in_bounds = min(start, other_start) >= 0 and 0 <= length <= max_length
        return in_bounds and not self._differs_within(start, other, other_start)(length)

    def common_extension(
        self,
        start: int,
        other: "PrefixHashes",
        other_start: int,
        backward: bool = False,
    ) -> int:
        """Return how many code points match after these offsets, or before them if ``backward``."""
        if not (0 <= start <= self.length and 0 <= other_start <= other.length):
            return 0
        if backward:
            distances = range(-1, -min(start, other_start) - 1, -1)
        else:
            distances = range(
                1, min(self.length - start, other.length - other_start) + 1
            )
        return bisect_left(
            distances, True, key=self._differs_within(start, other, other_start)
        )

    def _differs_within(
        self, start: int, other: "PrefixHashes", other_start: int
    ) -> Callable:
        """Build a predicate for whether the texts differ within a signed distance of the offsets."""
        hash_params = [
            (sums, other_sums, pow(base, other_start - start, modulus), modulus)
            for sums, other_sums, modulus, base in zip(
                self._lanes, other._lanes, _MODULI, _BASES
            )
        ]

        def differs(distance: int) -> bool:
            for sums, other_sums, shift, modulus in hash_params:
                shifted_hash = (sums[start + distance] - sums[start]) * shift
                if (
                    shifted_hash
                    - other_sums[other_start + distance]
                    + other_sums[other_start]
                ) % modulus:
                    return True
            return False

        return differs


def fingerprint_texts(
    docs: DataFrame,
    compare_with: Mapping[str, str] | None = None,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``fingerprint`` of the whole text and optionally compare it with other text columns.

    ``compare_with`` maps each output column name to a text column to compare against. The output
    struct holds that text's ``fingerprint``, the lengths of the common ``prefix`` and the
    non-overlapping common ``suffix``, and ``likeness``, the fraction of the longer text they cover.
    ``likeness`` is 1 only for equal texts, including two empty ones.
    """
    compare_cols = dict(compare_with or {})

    def compute_fields(text: str, *other_texts: str) -> tuple:
        hashes = PrefixHashes(text)
        return hashes.fingerprint(), *(
            _compare_texts(hashes, PrefixHashes(other)) for other in other_texts
        )

    schema = ", ".join(
        [
            "fingerprint string",
            *(f"`{name}` {_COMPARISON_SCHEMA}" for name in compare_cols),
        ]
    )
    return with_text_fields(
        docs, schema, compute_fields, text_col, *compare_cols.values()
    )


def extend_matches(
    pairs: DataFrame,
    *,
    text_col: str = "text",
    other_col: str = "other_text",
    anchors_col: str = "anchors",
) -> DataFrame:
    """Add ``matches``, the longest common substring of two texts around each anchor.

    An anchor is a two-element array holding an offset into each text. Its match has ``start``,
    ``other_start``, ``length`` and the substring's ``fingerprint``. An anchor that is null,
    contains null or is out of bounds yields a null match. A null anchor list yields no matches.
    """

    def extend_anchors(text: str, other_text: str, anchors: list | None) -> tuple:
        hashes = PrefixHashes(text)
        other_hashes = PrefixHashes(other_text)
        return (
            [_extend_anchor(hashes, other_hashes, anchor) for anchor in anchors or ()],
        )

    match_schema = (
        "struct<start: long, other_start: long, length: long, fingerprint: string>"
    )
    return with_text_fields(
        pairs,
        f"matches array<{match_schema}>",
        extend_anchors,
        text_col,
        other_col,
        also=[anchors_col],
    )


def _compare_texts(hashes: PrefixHashes, other: PrefixHashes) -> tuple:
    min_len, max_len = sorted((hashes.length, other.length))
    prefix = hashes.common_extension(0, other, 0)
    suffix = hashes.common_extension(hashes.length, other, other.length, backward=True)
    suffix = min(suffix, min_len - prefix)
    return (
        other.fingerprint(),
        prefix,
        suffix,
        (prefix + suffix) / max_len if max_len else 1.0,
    )


def _extend_anchor(
    hashes: PrefixHashes, other: PrefixHashes, anchor: list | None
) -> tuple | None:
    if anchor is None or len(anchor) != 2 or None in anchor:
        return None
    offset, other_offset = anchor
    if not hashes.spans_equal(offset, other, other_offset, 0):
        return None
    left_len = hashes.common_extension(offset, other, other_offset, backward=True)
    start = offset - left_len
    end = offset + hashes.common_extension(offset, other, other_offset)
    return start, other_offset - left_len, end - start, hashes.fingerprint(start, end)


@lru_cache(maxsize=1)
def _compute_block_powers() -> list[np.ndarray]:
    tables = []
    for modulus, base in zip(_MODULI, _BASES):
        powers = np.ones(1, np.uint64)
        while len(powers) < _BLOCK_SIZE:
            powers = np.concatenate(
                [powers, powers * pow(base, len(powers), modulus) % modulus]
            )
        tables.append(powers)
    return tables
