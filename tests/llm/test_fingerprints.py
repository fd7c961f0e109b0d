from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    assert_only_adds_columns,
    documents,
    make_edge_case_documents,
)
from tests.samples import table
from topicferry.llm.fingerprints import PrefixHashes, extend_matches, fingerprint_texts

TEXTS = st.text("ab\x00\U0010ffff", max_size=14)


@settings(max_examples=500, deadline=None)
@given(TEXTS, TEXTS, st.integers(0, 14), st.integers(0, 14), st.integers(0, 5))
def test_spans_and_extensions_match_string_comparison(
    text_a, text_b, pos_a, pos_b, length
):
    pos_a = min(pos_a, len(text_a))
    pos_b = min(pos_b, len(text_b))
    hashes_a = PrefixHashes(text_a)
    hashes_b = PrefixHashes(text_b)
    forward = len(commonprefix([text_a[pos_a:], text_b[pos_b:]]))
    backward = len(commonprefix([text_a[:pos_a][::-1], text_b[:pos_b][::-1]]))

    assert hashes_a.common_extension(pos_a, hashes_b, pos_b) == forward
    assert hashes_a.common_extension(pos_a, hashes_b, pos_b, backward=True) == backward
    assert hashes_a.spans_equal(pos_a, hashes_b, pos_b, length) == (length <= forward)
    assert hashes_a.fingerprint(pos_a) == PrefixHashes(text_a[pos_a:]).fingerprint()
    assert (hashes_a.fingerprint(pos_a) == hashes_b.fingerprint(pos_b)) == (
        text_a[pos_a:] == text_b[pos_b:]
    )


def test_locates_single_character_change_in_long_text():
    modified_text = f"xyz{LONG_TEXT[:1_000_000]}😀{LONG_TEXT[1_000_001:]}"
    hashes = PrefixHashes(LONG_TEXT)
    modified_hashes = PrefixHashes(modified_text)
    assert hashes.common_extension(0, modified_hashes, 3) == 1_000_000
    assert (
        hashes.fingerprint(70_000, 900_000)
        == PrefixHashes(LONG_TEXT[70_000:900_000]).fingerprint()
    )


def test_thue_morse_strings_do_not_collide():
    bits = [i.bit_count() % 2 for i in range(4096)]
    texts = ("".join(letters[bit] for bit in bits) for letters in ("ab", "ba"))
    assert len({PrefixHashes(text).fingerprint() for text in texts}) == 2


def test_out_of_bounds_positions_do_not_match():
    hashes = PrefixHashes("aaa")
    assert (
        hashes.common_extension(-1, hashes, 0)
        == hashes.common_extension(0, hashes, 4)
        == 0
    )
    assert not hashes.spans_equal(-1, hashes, 0, 1)
    with pytest.raises(ValueError, match="no span"):
        hashes.fingerprint(2, 9)


def test_similarity_is_common_prefix_and_suffix_ratio(spark):
    cases = {
        ("abcdefgh", "abcXefgh"): (3, 4, 7 / 8),
        ("aaaa", "aa"): (2, 0, 0.5),
        ("same", "same"): (4, 0, 1.0),
        ("abc", "xyz"): (0, 0, 0.0),
        (None, ""): (0, 0, 1.0),
        ("a", None): (0, 0, 0.0),
    }
    pairs_df = table(spark, list(cases), "text string, other string")
    rows = fingerprint_texts(pairs_df, {"to other": "other"}).collect()
    assert {row[:2]: row["to other"][1:] for row in rows} == cases


def test_anchors_extend_to_maximal_matches(spark):
    anchors = [[9, 11], [0, 0], [99, 0], [None, 1], None]
    rows = [
        ("a: shared passage!", "😀 b) shared passage?", anchors),
        (None, None, None),
    ]
    pairs_df = table(
        spark, rows, "text string, other_text string, anchors array<array<int>>"
    )
    matched_row, null_row = extend_matches(pairs_df).collect()
    passage_hash, empty_hash = (
        PrefixHashes(text).fingerprint() for text in (" shared passage", "")
    )
    assert matched_row.matches == [
        (2, 4, 15, passage_hash),
        (0, 0, 0, empty_hash),
        None,
        None,
        None,
    ]
    assert null_row.matches == []


def test_handles_edge_cases_and_empty_input(spark):
    rows = assert_only_adds_columns(
        fingerprint_texts(make_edge_case_documents(spark)), "fingerprint"
    )
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert fingerprint_texts(documents(spark, [])).collect() == []
