"""Compare each built-in plan with its reference SQL, on the test tables and on tables with no messages."""

from importlib import import_module

import pytest

from tests.comparison import assert_matches_sql, run_sql
from topicferry.plans import audits, audits_sql, upkeep, upkeep_sql
from topicferry.plans.cli import PLANS

EXACT_PLANS = [
    pytest.param(
        plan, getattr(import_module(f"{plan.__module__}_sql"), name.upper()), id=name
    )
    for name, plan in PLANS.items()
    if plan not in (audits.replay_share_estimate, upkeep.produce_text_lines)
]


@pytest.mark.parametrize(("plan", "statement"), EXACT_PLANS)
def test_plan_matches_reference_sql(spark, data_dir, plan, statement):
    assert_matches_sql(plan(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize(("plan", "statement"), EXACT_PLANS)
def test_plan_handles_empty_tables(spark, empty_data_dir, plan, statement):
    assert_matches_sql(plan(spark, empty_data_dir), empty_data_dir, statement)


@pytest.mark.parametrize("tables", ["data_dir", "empty_data_dir"])
def test_produced_lines_match_reference_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    lines_df = upkeep.produce_text_lines(spark, input_dir).select(
        "doc_id", "line_no", "value"
    )
    assert_matches_sql(lines_df, input_dir, upkeep_sql.NON_EMPTY_LINES)


def test_replay_share_estimate_is_within_tolerance_of_exact_count(spark, data_dir):
    exact = run_sql(data_dir, audits_sql.DISTINCT_MESSAGES_PER_DAY).to_pylist()
    estimated = audits.replay_share_estimate(spark, data_dir).collect()

    assert {row[:2]: row[2:4] for row in estimated} == {
        (row["topic"], row["msg_day"]): (
            row["rows_read"],
            pytest.approx(row["messages"], rel=0.03),
        )
        for row in exact
    }
