"""Tests for table sinks under retried and interrupted writes."""

import random
from collections import Counter
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.samples import write_parquet_atomically, collect_row_counts, table
from topicferry import paths
from topicferry.sinks.keyed import KeyedTable
from topicferry.sinks.tables import Batch, BatchLog, VersionedTable, replace_table

ID_SCHEMA = "id bigint"


def test_versioned_table_replace_is_atomic(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    versioned_table.replace(spark.range(3))

    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        versioned_table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('made-up failure'))")
        )
    write_parquet_atomically(tmp_path / "revision=9", [(99,)], ID_SCHEMA)
    assert versioned_table.read().count() == 3
    assert versioned_table.superseded() == []

    versioned_table.replace(spark.range(5))
    assert versioned_table.read().count() == 5
    assert {*versioned_table.superseded(), versioned_table.current()} == set(
        map(str, tmp_path.iterdir())
    )
    assert versioned_table.current() not in versioned_table.superseded()


def test_replace_table_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    for _ in range(2):
        assert replace_table(spark.range(3), str(tmp_path)).count() == 3
    assert (tmp_path / "precious.txt").read_text() == "keep"


@pytest.mark.parametrize(
    "names", [[], ["007", "1e3"], ["", "a/b", "x=y%20", "é [*]", "NULL"]]
)
def test_partition_values_round_trip(spark, tmp_path, names):
    rows = [(name, index) for index, name in enumerate(names)]
    written_df = replace_table(
        table(spark, rows, "name string, id int"), str(tmp_path), ["name"]
    )
    assert collect_row_counts(written_df) == Counter(rows)


def test_batch_log_contains_each_committed_batch_once(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    assert log.read(ID_SCHEMA).collect() == []
    write_parquet_atomically(tmp_path / "run=a/batch=1/revision=1", [(99,)], ID_SCHEMA)

    for batch in [Batch("a", 0), Batch("a", 0), Batch("a", 1), Batch("b", 0)]:
        log.append(spark.range(1), batch)

    assert sorted(log.read(ID_SCHEMA).collect()) == [
        (0, "a", 0),
        (0, "a", 1),
        (0, "b", 0),
    ]


def test_keyed_table_upserts_match_reference_dict(spark, tmp_path):
    schema = "key int, rank int, value string"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["rank"])
    rng, expected = random.Random(9), {}
    assert keyed_table.read().collect() == []

    for step in range(1, 19):
        key_ranks = [(rng.randrange(40), rng.randrange(100)) for _ in range(10)]
        rows = [
            (key, rank, f"{key} at {rank}" if rank % 5 else None)
            for key, rank in key_ranks
        ]
        if step in (3, 8):
            write_parquet_atomically(
                tmp_path / f"step={step}/revision=1", [(0, 999, "broken off")], schema
            )
        keyed_table.upsert(table(spark, rows, schema))
        for row in rows:
            expected[row[0]] = max(
                expected.get(row[0], row), row, key=lambda record: record[1]
            )
        assert collect_row_counts(keyed_table.read()) == Counter(expected.values())

    steps_read = {file.split("/")[-3] for file in keyed_table.read().inputFiles()}
    assert steps_read == {"step=8", "step=16", "step=17", "step=18"}
    assert keyed_table.superseded() == [
        f"{tmp_path}/step={n}" for n in range(1, 16) if n != 8
    ]


def test_shared_dir_requires_checkpoint_config_on_cluster():
    def make_session(master, **conf):
        return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))

    configured_session = make_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert paths.shared_dir(configured_session) == "hdfs:///shared"
    assert paths.shared_dir(make_session("local[8]"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        paths.shared_dir(make_session("yarn"))


def test_checkpoints_use_shared_dir_marked_for_deletion_on_exit(spark):
    checkpointed_df = paths.checkpointed(spark.range(0, 3, 1, 1))
    (file,) = checkpointed_df.inputFiles()
    file_system, checkpoint_dir = paths.resolve_hadoop_path(
        spark, urlparse(file).path.partition("/rows/")[0]
    )
    assert (
        checkpointed_df.count() == 3 and urlparse(paths.shared_dir(spark)).path in file
    )
    assert file_system.cancelDeleteOnExit(checkpoint_dir) and file_system.deleteOnExit(
        checkpoint_dir
    )
