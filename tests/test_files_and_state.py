"""Attempt folders, versioned state tables and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from touchline.session import checkpoint_root, new_run_folder
from touchline.sources.files import complete_attempt, is_complete, new_attempt
from touchline.streaming import state_table
from touchline.streaming.state_table import ChangeLog


def test_incomplete_attempts_are_ignored_and_never_replaced(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="attempts-"), "table")
    assert complete_attempt(spark, base) is None
    broken = new_attempt(base)
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as fh:
        fh.write("not a finished write")
    assert complete_attempt(spark, base) is None
    good = new_attempt(base)
    spark.range(3).write.parquet(good)
    assert complete_attempt(spark, base) == good and is_complete(spark, good)
    assert os.path.exists(os.path.join(broken, "part-0.parquet"))


PAIRS = "g bigint, k bigint"


def _pairs(spark, *rows):
    return spark.createDataFrame(rows, PAIRS)


def _keys(spark, *keys):
    return spark.createDataFrame([(k,) for k in keys], "g bigint")


def test_a_replayed_batch_writes_a_second_attempt_with_the_same_rows(spark):
    table = ChangeLog(spark, tempfile.mkdtemp(prefix="state-"), "g", _pairs(spark).schema)
    assert table.read().collect() == []
    table.write(0, _keys(spark, 0, 1), _pairs(spark, (0, 5), (1, 5)))
    # The second batch comes twice, as after a failure between the write and the checkpoint.
    for _ in range(2):
        table.write(1, _keys(spark, 1, 2, 3), _pairs(spark, (1, 6), (2, 6), (3, 6)))
    assert sorted(map(tuple, table.read().collect())) == [(0, 5), (1, 6), (2, 6), (3, 6)]
    assert sorted(map(tuple, table.read(before=1).collect())) == [(0, 5), (1, 5)]
    assert len(os.listdir(os.path.join(table.folder, "changes", "000000000001"))) == 2


def test_a_batch_writes_only_the_keys_it_changed_and_replaces_all_their_rows(spark):
    table = ChangeLog(spark, tempfile.mkdtemp(prefix="state-"), "g", _pairs(spark).schema)
    table.write(0, _keys(spark, 1, 2, 3), _pairs(spark, (1, 1), (1, 2), (2, 5), (3, 7)))
    table.write(1, _keys(spark, 1, 3), _pairs(spark, (1, 3)))
    assert sorted(map(tuple, table.read().collect())) == [(1, 3), (2, 5)]
    written = spark.read.parquet(os.path.join(table.folder, "changes", "000000000001"))
    assert sorted(r.key for r in written.collect()) == [1, 3]


def test_the_whole_state_is_written_now_and_then(spark, monkeypatch):
    monkeypatch.setattr(state_table, "COMPACT_AFTER", 2)
    table = ChangeLog(spark, tempfile.mkdtemp(prefix="state-"), "g", _pairs(spark).schema)
    for n in range(5):
        table.write(n, _keys(spark, n, 0), _pairs(spark, (n, n)))
    assert sorted(os.listdir(os.path.join(table.folder, "whole"))) == ["000000000001", "000000000003"]
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert sorted(map(tuple, table.read(before=1).collect())) == [(0, 0)]


def test_work_folders_live_under_the_session_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert a != b and a.startswith(os.path.join(root, "touchline", "x"))
