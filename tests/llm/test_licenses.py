"""Tests for license notice detection. The misspelled notices are synthetic."""

import random
import re

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    assert_only_adds_columns,
    documents,
    make_edge_case_documents,
    fetch_sql_rows,
)
from topicferry.llm import runs, runs_sql
from topicferry.llm.licenses import NOTICES, Notice, NoticeFinder, scan_licenses


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def find_notices_brute_force(words, notice):
    """Return the starting word index and edit distance of each match by checking every word span."""
    candidates = [
        (edit_distance(span_text, notice.phrase), span_start, span_end)
        for span_start in range(len(words))
        for span_end in range(span_start + 1, len(words) + 1)
        if abs(
            len(span_text := " ".join(words[span_start:span_end])) - len(notice.phrase)
        )
        <= notice.max_edits
    ]
    matches = []
    for edits, span_start, span_end in sorted(candidates):
        is_disjoint = all(
            span_end <= start or end <= span_start for _, start, end in matches
        )
        if edits == 0 or (edits <= notice.max_edits and is_disjoint):
            matches.append((edits, span_start, span_end))
    return sorted((span_start, edits) for edits, span_start, _ in matches)


def add_typos(phrase, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(phrase) + 1)
        suffix = phrase[pos + rng.randrange(2) :]
        phrase = phrase[:pos] + rng.choice(["", "x", "é", " "]) + suffix
    return phrase


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.phrase)
def test_seed_and_verify_search_matches_brute_force(notice):
    rng = random.Random(notice.phrase)
    finder = NoticeFinder([notice])
    for _ in range(25):
        copies = [
            add_typos(notice.phrase, rng.randint(0, notice.max_edits + 1), rng)
        ] * 2
        text = rng.choice(["", "a ", "so "]) + rng.choice([" ", " a ", " or "]).join(
            copies
        )
        n_words, hits = finder.find(text)
        assert n_words == len(text.split())
        assert [(hit.word, hit.edits) for hit in hits] == find_notices_brute_force(
            text.split(), notice
        ), text


def test_spans_are_code_point_offsets_into_original_text(spark):
    text = "😀 İ café: ALL\n rigths -- Reserved! See CC-BY-NC; occ by, cc bye."
    (row,) = scan_licenses(documents(spark, [text])).collect()
    assert [
        (text[hit.start : hit.end], hit.word, hit.edits) for hit in row.notices
    ] == [
        ("ALL\n rigths -- Reserved", 3, 2),
        ("CC-BY", 7, 0),
        ("CC-BY-NC", 7, 0),
    ]
    assert (row.license_labels, row.license_score) == (
        ["cc-by", "cc-by-nc", "reserved"],
        1.0,
    )


def test_misspelled_notice_at_end_of_long_text_scores_below_one(spark):
    (row,) = scan_licenses(
        documents(spark, [f"{LONG_TEXT} General Public Licence"])
    ).collect()
    assert (row.notices[0].word, row.license_labels) == (150_000, ["gpl"])
    assert row.license_score == pytest.approx(21 / 22)


def test_exact_matches_may_overlap():
    _, hits = NoticeFinder([Notice("twice", "ho ho", 1)]).find("Ho, ho, ho!")
    assert [hit.word for hit in hits] == [0, 1]


@pytest.mark.parametrize(
    "notices", [[], [Notice("none", "--")], [Notice("loose", "ab", 2)]]
)
def test_rejects_notices_without_seeds(notices):
    with pytest.raises(ValueError):
        NoticeFinder(notices)


def test_handles_edge_cases_and_empty_input(spark):
    added_cols = ("n_words", "notices", "license_labels", "license_score")
    for row in assert_only_adds_columns(
        scan_licenses(make_edge_case_documents(spark)), *added_cols
    ):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row.text or "").lower())
        assert [row[name] for name in added_cols] == [len(words), [], [], 0.0]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_report_matches_reference_sql_and_adds_labels(spark, data_dir):
    report = sorted(runs.license_report(spark, data_dir).collect())
    assert [row[:6] for row in report] == sorted(
        fetch_sql_rows(data_dir, runs_sql.BASE_LICENSE_NOTICES)
    )
    assert all(
        {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")}
        for row in report
    )
    licensed_query = "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)license|reserved')"
    labelled_ids = {row.doc_id for row in report if row.labels}
    assert labelled_ids == {
        doc_id for (doc_id,) in fetch_sql_rows(data_dir, licensed_query)
    }
