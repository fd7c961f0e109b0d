import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from tests import model
from tests.samples import (
    EDGE_CASE_VALUES,
    SAMPLE_TIMESTAMP,
    Message,
    messages,
    collect_row_counts,
    table,
)
from topicferry.batch.consume import consume_json
from topicferry.batch.repair import resend_missing_messages
from topicferry.operators import delivery
from topicferry.sinks.tables import Batch
from topicferry.sinks.topics import FolderSink, KafkaSink


def expected_relay_value(message):
    return model.prefixed(model.decode(message.msg_value))


@pytest.fixture(scope="module")
def faulty_relay():
    """Simulate relay inputs and outputs with lost, duplicated, reordered and unexpected messages.

    Output offsets have wide gaps, so each partition spans many chunks.
    """
    rng = random.Random(7)
    inputs = [
        Message(
            "in", n % 3, 2**33 + n, SAMPLE_TIMESTAMP + timedelta(seconds=n // 4), value
        )
        for n, value in enumerate(rng.choices(EDGE_CASE_VALUES, k=900))
    ]
    sent = [
        (m.msg_time, expected_relay_value(m))
        for m in inputs
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    sent += [
        (SAMPLE_TIMESTAMP, None),
        (SAMPLE_TIMESTAMP, None),
        (SAMPLE_TIMESTAMP, b""),
        (SAMPLE_TIMESTAMP, b"foreign"),
    ]
    for i in rng.sample(range(len(sent) - 9), 150):
        sent[i], sent[i + 9] = sent[i + 9], sent[i]
    outputs = [
        Message("out", rng.randrange(2), n * 2500, *pair) for n, pair in enumerate(sent)
    ]
    return inputs, outputs


def make_dump_with_duplicates(spark, records):
    return table(spark, records + records[::5] + records[:1] * 300)


def test_reconcile_reports_only_count_mismatches(spark, faulty_relay):
    inputs, outputs = faulty_relay
    sent = Counter(
        (message.msg_time, expected_relay_value(message)) for message in inputs
    )
    delivered = Counter((message.msg_time, message.msg_value) for message in outputs)

    def get_status(key):
        if not sent[key]:
            return "unexpected"
        return "lost" if delivered[key] < sent[key] else "duplicated"

    result_df = delivery.reconcile(
        *(make_dump_with_duplicates(spark, records) for records in faulty_relay)
    )

    mismatched_keys = [key for key in sent | delivered if sent[key] != delivered[key]]
    assert set(map(get_status, mismatched_keys)) == {"unexpected", "lost", "duplicated"}
    assert collect_row_counts(result_df) == Counter(
        (*k, sent[k], delivered[k], get_status(k)) for k in mismatched_keys
    )


def test_find_undelivered_reports_last_of_identical_inputs(
    spark, faulty_relay, any_join
):
    inputs, outputs = faulty_relay
    duplicates = [
        Message("in", n % 2, n * 9000, msg_value=b"heartbeat") for n in range(60)
    ]
    inputs, outputs = inputs + duplicates, outputs + messages(
        [expected_relay_value(duplicates[0])] * 41, 2**40
    )
    unmatched_counts = Counter(
        (message.msg_time, message.msg_value) for message in outputs
    )
    expected = Counter()
    for message in sorted(inputs, key=lambda m: (m.partition_no, m.msg_offset)):
        match_key = (message.msg_time, expected_relay_value(message))
        unmatched_counts[match_key] -= 1
        if unmatched_counts[match_key] < 0:
            expected[(message.partition_no, message.msg_offset, *match_key)] += 1

    dumps = (make_dump_with_duplicates(spark, records) for records in (inputs, outputs))
    assert collect_row_counts(delivery.find_undelivered(*dumps)) == expected


def test_repair_resends_all_lost_messages_and_leaves_other_mismatches(
    spark, tmp_path, faulty_relay
):
    input_df, output_df = (table(spark, records) for records in faulty_relay)
    sink = FolderSink(str(tmp_path))
    assert [
        resend_missing_messages(input_df, output_df, sink).isEmpty() for _ in range(2)
    ] == [False, True]

    repaired_df = output_df.unionByName(
        sink.read(spark, "fraud"), allowMissingColumns=True
    )

    other_mismatches_df = delivery.reconcile(input_df, output_df).filter(
        "status <> 'lost'"
    )
    assert collect_row_counts(
        delivery.reconcile(input_df, repaired_df)
    ) == collect_row_counts(other_mismatches_df)


def test_subsequent_repair_resends_only_newly_lost_messages(spark, tmp_path):
    sink = FolderSink(str(tmp_path))
    inputs = messages([b"a", b"b", b"b", b"c"])
    sink.send(
        table(spark, messages([expected_relay_value(inputs[0])])),
        "fraud",
        Batch("relay", 0),
    )

    def repair(count):
        resent_df = resend_missing_messages(
            table(spark, inputs[:count]), sink.read(spark, "fraud"), sink
        )
        return sorted(row.msg_offset for row in resent_df.collect())

    assert [repair(2), repair(4)] == [[1], [2, 3]]
    assert delivery.reconcile(table(spark, inputs), sink.read(spark, "fraud")).isEmpty()


def test_repair_rejects_sink_that_changes_timestamps(spark):
    with pytest.raises(ValueError, match="times"):
        resend_missing_messages(
            table(spark, [Message()]), table(spark, []), KafkaSink("host:9092")
        )


@pytest.mark.parametrize(
    "runs", [("first", "resubmitted"), ("behind a resubmitted one",)]
)
def test_folder_topic_replays_are_visible_to_audits_and_consumers(
    spark, tmp_path, runs
):
    sink = FolderSink(f"{tmp_path}/topics")
    sent = messages([b"a", b"b", None])
    relayed_once = [
        message._replace(msg_value=expected_relay_value(message)) for message in sent
    ]
    for run in runs:
        sink.send(table(spark, relayed_once * (2 // len(runs))), "fraud", Batch(run, 0))
    input_df = table(spark, sent)
    output_df = sink.read(spark, "fraud")

    mismatches_df = delivery.reconcile(input_df, output_df)
    assert collect_row_counts(mismatches_df, "sent", "delivered", "status") == {
        (1, 2, "duplicated"): 3
    }
    assert delivery.check_order(input_df, output_df).isEmpty()
    assert consume_json(output_df, f"{tmp_path}/records").count() == 6


def test_check_order_matches_sequential_partition_scan(spark, faulty_relay):
    inputs, outputs = faulty_relay
    inputs_by_key = defaultdict(list)
    for message in inputs:
        inputs_by_key[message.msg_time, expected_relay_value(message)].append(message)
    delivered = Counter((message.msg_time, message.msg_value) for message in outputs)
    offsets_by_route = defaultdict(list)
    for output in outputs:
        key = (output.msg_time, output.msg_value)
        if delivered[key] == 1 and len(inputs_by_key[key]) == 1:
            (source,) = inputs_by_key[key]
            offsets_by_route[source.partition_no, output.partition_no].append(
                source.msg_offset
            )

    result_df = delivery.check_order(
        *(make_dump_with_duplicates(spark, records) for records in faulty_relay)
    )

    assert collect_row_counts(result_df) == Counter(
        (
            *route,
            len(offsets),
            sum(current < previous for previous, current in pairwise(offsets)),
        )
        for route, offsets in offsets_by_route.items()
    )


def test_check_order_excludes_duplicates_at_same_offset_across_partitions(spark):
    outputs = [
        Message(partition_no=n, msg_value=expected_relay_value(Message()))
        for n in range(2)
    ]
    assert (
        delivery.check_order(table(spark, [Message()]), table(spark, outputs)).count()
        == 0
    )


def test_duplicate_ratio_is_exact_for_small_input(spark):
    dump = messages([None, None, b"", b"a", b"a", b"a"]) + messages(
        [b"a"], topic="other"
    )
    dump += messages(
        [b"a", b"a"], msg_time=SAMPLE_TIMESTAMP + timedelta(microseconds=1)
    )
    assert sorted(delivery.estimate_duplicate_ratio(table(spark, dump)).collect()) == [
        ("other", SAMPLE_TIMESTAMP.date(), 1, 1, 0.0),
        ("stream-in", SAMPLE_TIMESTAMP.date(), 8, 4, 0.5),
    ]


@pytest.mark.parametrize("distinct", [5_000, 300_000, 400_000])
def test_duplicate_ratio_is_within_tolerance_for_large_input(spark, distinct):
    dump_df = spark.range(400_000).selectExpr(
        "'t' AS topic",
        "TIMESTAMP_NTZ '2025-03-01' AS msg_time",
        f"binary(string(id % {distinct})) AS msg_value",
    )
    (row,) = delivery.estimate_duplicate_ratio(dump_df).collect()
    assert row.distinct_estimate == pytest.approx(distinct, rel=0.03)
    assert 0 <= row.copy_share == 1 - row.distinct_estimate / 400_000
