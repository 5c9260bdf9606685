"""Tests for cleanup of a job's files in the shared folder."""

from __future__ import annotations

import pytest

from coverline import runtime
from coverline.sources.files import Folder
from tests.support import collect_sorted_rows


def test_loop_checkpointer_keeps_only_latest_checkpoint(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path))
    initial_df = runtime.materialize(spark.range(3))
    df = initial_df
    checkpointer = runtime.LoopCheckpointer()
    for _ in range(3):
        df = checkpointer.advance(df.selectExpr("id * 2 AS id"))
        assert len(list(tmp_path.iterdir())) == 2
    assert collect_sorted_rows(df) == [(0,), (8,), (16,)]
    assert collect_sorted_rows(initial_df) == [(0,), (1,), (2,)]


def test_cleanup_rejects_folder_not_created_by_run(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_before_exit()
    assert tmp_path.exists()
