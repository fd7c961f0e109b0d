import random
from collections import Counter

import pytest

from tests import model
from tests.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_VALUES,
    SCHEMAS,
    UNUSABLE_FIELDS,
    catalog,
    messages,
    collect_row_counts,
    table,
    version,
)
from topicferry.batch import deployment
from topicferry.sinks.tables import VersionedTable
from topicferry.sources.tables import TABLE_SCHEMAS


def make_job_configs(spark, rows):
    return table(spark, rows, TABLE_SCHEMAS["job_configs"])


def read_rejected_job_ids(spark, output_dir):
    report_df = VersionedTable(spark, f"{output_dir}/refused_jobs").read()
    return sorted(row.job_id for row in report_df.collect())


def is_on_cycle(job, jobs):
    reachable_topics = {job[3]}
    for _ in jobs:
        reachable_topics |= {other[3] for other in jobs if other[2] in reachable_topics}
    return job[2] in reachable_topics


def simulate_cascade(text, topic, jobs, route=()):
    for job_id, kind, input_topic, output_topic, name in jobs:
        if input_topic == topic:
            value = (
                model.prefixed(text)
                if kind == "modify"
                else model.json_record(text, name)
            )
            extended_route = (*route, str(job_id))
            yield ">".join(extended_route), len(extended_route), output_topic, value
            yield from simulate_cascade(
                value.decode(), output_topic, jobs, extended_route
            )


def assert_cascade_matches_simulation(spark, output_dir, jobs, inputs):
    result_df = deployment.run_cascade(
        table(spark, inputs), make_job_configs(spark, jobs), str(output_dir)
    )

    accepted = [job for job in jobs if not is_on_cycle(job, jobs)]
    assert read_rejected_job_ids(spark, output_dir) == [
        job[0] for job in jobs if job not in accepted
    ]
    columns = ("topic", "msg_offset", "route", "hops", "out_topic", "msg_value")
    assert collect_row_counts(result_df, *columns) == Counter(
        (message.topic, message.msg_offset, *output)
        for message in inputs
        for output in simulate_cascade(
            model.decode(message.msg_value), message.topic, accepted
        )
    )


def test_each_job_matches_its_standalone_output(spark, tmp_path, any_join):
    jobs = {
        (1, "modify", None, None, "unused"): ("fraud", model.prefixed),
        (2, "json", None, None, None): ("stream-out", model.json_record),
        (3, "json", None, None, None): ("stream-out", model.json_record),
        (4, "json", "transactions", "", ""): (
            "",
            lambda text: model.json_record(text, ""),
        ),
        (5, "json", None, "a/b", '"€"'): (
            "a/b",
            lambda text: model.json_record(text, '"€"'),
        ),
        (6, "avro", None, "007", "unused"): ("007", model.avro_record),
        (7, "framed", None, "x", None): (
            "x",
            lambda t: model.framed_record(t, 300, SCHEMAS[300]),
        ),
    }
    idle_jobs = [(8, "json", "", None, None), (9, "json", "fraud", None, None)]
    unknown_kind_jobs = [(10, "JSON", None, None, None), (11, None, None, None, None)]
    inputs = messages(EDGE_CASE_VALUES) + messages(
        EDGE_CASE_VALUES, topic="transactions"
    )

    result_df = deployment.run_jobs(
        table(spark, inputs + messages([b"other"], topic="Transactions")),
        make_job_configs(spark, [*jobs, *idle_jobs, *unknown_kind_jobs]),
        catalog(spark, [version(1, 7), version(2, 300)]),
        str(tmp_path),
    )

    assert read_rejected_job_ids(spark, tmp_path) == [10, 11]
    assert collect_row_counts(
        result_df, "job_id", "msg_offset", "out_topic", "msg_value", "status"
    ) == Counter(
        (
            job[0],
            offset,
            topic,
            encode(text),
            "published" if encode(text) else "null_refused",
        )
        for job, (topic, encode) in jobs.items()
        for offset, text in enumerate(EDGE_CASE_TEXTS)
    )


def test_unusable_schema_rejects_only_framed_jobs(spark, tmp_path, caplog):
    result_df = deployment.run_jobs(
        table(spark, messages([b"a"])),
        make_job_configs(
            spark, [(1, "framed", None, None, None), (2, "avro", None, None, None)]
        ),
        catalog(spark, [version(1, 8, UNUSABLE_FIELDS)]),
        str(tmp_path),
    )
    assert read_rejected_job_ids(spark, tmp_path) == [1]
    assert f"{tmp_path}/refused_jobs" in caplog.text
    assert collect_row_counts(result_df, "job_id") == Counter([(2,)])


@pytest.mark.parametrize("seed", [5, 6])
def test_cascade_handles_fan_out_fan_in_and_cycles(spark, tmp_path, any_join, seed):
    rng = random.Random(seed)
    edges = [sorted(rng.sample(range(9), 2)) for _ in range(14)] + [
        (3, 3),
        (6, 5),
        (5, 6),
    ]
    jobs = [
        (
            n,
            rng.choice(["modify", "json"]),
            f"t{src}",
            f"t{dst}",
            rng.choice(['\\"€', ""]),
        )
        for n, (src, dst) in enumerate(edges)
    ]
    inputs = [
        message
        for n in range(9)
        for message in messages(EDGE_CASE_VALUES, topic=f"t{n}")
    ]
    assert_cascade_matches_simulation(spark, tmp_path, jobs, inputs)


def test_cascade_keeps_long_chain_between_two_cycles(spark, tmp_path):
    first_cycle = [(f"a{n}", f"a{(n + 1) % 11}") for n in range(11)]
    chain = [("a0", "b0"), *((f"b{n}", f"b{n + 1}") for n in range(12))]
    edges = [*first_cycle, *chain, ("b12", "b12")]
    jobs = [(n, "modify", src, dst, "") for n, (src, dst) in enumerate(edges)]
    inputs = messages([b"x", None], topic="a0")
    assert_cascade_matches_simulation(spark, tmp_path, jobs, inputs)


def test_cascade_excludes_avro_jobs_from_cycle_detection(spark, tmp_path):
    forward_job = (1, "json", None, None, None)
    reverse_job = (2, "avro", "stream-out", "stream-in", "")
    jobs_df = make_job_configs(spark, [forward_job, reverse_job])
    result_df = deployment.run_cascade(
        table(spark, messages([b"a"])), jobs_df, str(tmp_path)
    )
    assert collect_row_counts(result_df, "route", "msg_value") == Counter(
        [("1", model.json_record("a"))]
    )


def test_cascade_with_too_many_routes_fails_before_writing(spark, tmp_path):
    fan_out_jobs = [
        (n, "modify", f"t{n // 2}", f"t{n // 2 + 1}", "") for n in range(60)
    ]
    with pytest.raises(ValueError, match="routes"):
        deployment.run_cascade(
            table(spark, []), make_job_configs(spark, fan_out_jobs), str(tmp_path)
        )
    assert list(tmp_path.iterdir()) == []
