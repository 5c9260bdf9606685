"""Tests for stored tables, quarantines and versions, with a focus on interrupted jobs."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from coverline.runtime import create_small_dataframe
from coverline.sources import tables
from coverline.sources.files import Folder
from coverline.sources.store import ValidatedRows, Store
from coverline.sources.tables import Delivery
from tests.support import collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def frame(spark):
    return lambda *records: create_small_dataframe(
        spark, records, "sport string, id int, value string"
    )


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_save_overwrites_table_and_old_revisions_stay_readable(store, frame):
    store.save("games", frame(("a", 1, "old"), ("b", 1, "old")))
    assert collect_sorted_rows(store.save("games", frame(("a", 2, "new")))) == [
        ("a", 2, "new")
    ]
    assert store.table("games").read(revision=1).count() == 2
    assert store.table_names() == ["games"]


def test_overwriting_one_sport_does_not_modify_existing_files(store, frame, tmp_path):
    store.save(
        "games",
        frame(("a", 1, "old"), ("b", 1, "old"), ("c", 1, "old"), (None, 1, "old")),
    )
    mtimes_before = get_file_mtimes(tmp_path)
    store.save("games", frame(("a", 2, "new"), ("b", 2, "not asked for")), sports=["a"])
    store.save("games", frame(), sports=["c"])
    assert collect_sorted_rows(store.read("games")) == [
        ("a", 2, "new"),
        ("b", 1, "old"),
        (None, 1, "old"),
    ]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_upsert_replaces_all_rows_for_key_and_supports_deletes(store, frame):
    table = store.table("games")
    existing_rows = [(1, "x"), (1, "y"), (2, "z"), (2, "z"), (None, "n")]
    incoming_rows = [(1, "p"), (1, "q"), (3, "r"), (None, "m")]
    table.replace(frame(*[("a", *row) for row in existing_rows]))
    table.upsert(frame(*[("a", *row) for row in incoming_rows]), ["sport", "id"])
    table.upsert(
        frame(("a", 3, None)).withColumn("_deleted", lit(True)), ["sport", "id"]
    )
    table.append(frame(("a", 1, "s")))
    expected = [(1, "p"), (1, "q"), (1, "s"), (2, "z"), (2, "z"), (None, "m")]
    assert collect_sorted_rows(table.read(), "id", "value") == expected

    table.compact()
    (compacted_path,) = table.live_paths()
    assert (
        collect_sorted_rows(store.spark.read.parquet(compacted_path), "id", "value")
        == expected
    )


def test_filtered_read_does_not_return_superseded_rows(spark, store):
    table = store.table("games")
    table.replace(spark.range(3).selectExpr("id", "'old' AS state"))
    table.upsert(spark.range(1).selectExpr("id", "'new' AS state"), ["id"])
    filtered_df = table.read(thinned=lambda df: df.where("state = 'old'"))
    assert collect_sorted_rows(filtered_df) == [(1, "old"), (2, "old")]


def test_delivery_is_idempotent_after_compaction(store, frame, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table = store.table("games")
    table.append(frame(("a", 1, "x")), Delivery("week 1"))
    for batch_id in range(3):
        table.upsert(
            frame(("a", 2, str(batch_id))), ["id"], Delivery("stream", batch_id)
        )
    table.append(frame(("a", 1, "x")), Delivery("week 1"))
    table.upsert(frame(("a", 2, "stale")), ["id"], Delivery("stream", 1))
    assert collect_sorted_rows(table.read()) == [("a", 1, "x"), ("a", 2, "2")]
    assert len(table.live_paths()) <= 2


def test_with_origin_labels_kept_replaced_and_inserted_rows(store, frame):
    table = store.table("games")
    table.replace(frame(("a", 1, "x"), ("a", 2, "x"), ("a", 2, "x")))
    table.upsert(frame(("a", 2, "y"), ("a", 3, "y")), ["id"], Delivery("week 1"))
    origins = collect_sorted_rows(table.with_origin(Delivery("week 1")), "id", "origin")
    assert origins == [(1, "kept"), (2, "replaced"), (3, "inserted")]
    assert collect_sorted_rows(table.read_since(table.settled), "id") == [(2,), (3,)]
    assert table.read_with_superseded().count() == 5
    table.append(frame(("a", 4, "z")), Delivery("week 2"))
    with pytest.raises(ValueError, match="by key"):
        table.with_origin(Delivery("week 2"))


@pytest.mark.parametrize("by_key", [True, False])
def test_small_parts_are_compacted_without_rewriting_large_base(
    store, frame, monkeypatch, by_key
):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = store.table("games", order=["id"])
    table.replace(
        store.spark.range(20_000).selectExpr("'a' sport", "int(id) id", "'old' value")
    )
    (base_path,) = table.live_paths()
    for batch_id in range(6):
        batch_df = frame(("a", batch_id % 4, str(batch_id)))
        if by_key:
            table.upsert(
                batch_df.withColumn("_deleted", lit(batch_id in (0, 2))), ["id"]
            )
        else:
            table.append(batch_df)
    assert table.live_paths()[0] == base_path and len(table.live_paths()) <= 3
    values = "".join(
        value for (value,) in collect_sorted_rows(table.read().where("id < 4"), "value")
    )
    assert values == ("345" if by_key else "012345" + "old" * 4)


def test_cloned_table_updates_independently_of_source(spark, store, frame, tmp_path):
    source_table = store.table("first")
    cloned_table = store.table("second")
    source_table.replace(frame(("a", 1, "x"), ("a", 2, "x"), ("a", 3, "x")))
    source_table.upsert(frame(("a", 1, "y"), ("a", 2, "y")), ["id"])
    cloned_table.start_as(source_table)
    cloned_table.upsert(frame(("a", 2, "z")), ["id"])
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "a store", tmp_path / "copy"))
    )
    assert collect_sorted_rows(copied_store.read("first"), "id", "value") == [
        (1, "y"),
        (2, "y"),
        (3, "x"),
    ]
    assert collect_sorted_rows(copied_store.read("second"), "id", "value") == [
        (1, "y"),
        (2, "z"),
        (3, "x"),
    ]
    assert all("/copy/" in path for path in copied_store.read("second").inputFiles())


def test_append_matches_columns_by_name_and_rejects_type_changes(store, frame):
    table = store.table("games")
    table.append(frame(("a", 1, "x")))
    table.append(frame(("b", 2, "y")).select("id", "sport", lit(True).alias("extra")))
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, "x", None),
        ("b", 2, None, True),
    ]
    with pytest.raises(TypeError, match="id"):
        table.append(frame(("c", 3, "z")).withColumn("id", lit("three")))


def test_failed_write_leaves_table_unchanged(store, frame):
    store.save("games", frame(("a", 1, "old")))
    failing_expr = when(col("id") == 2, raise_error("stopped")).otherwise("new")
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.save(
            "games",
            frame(("a", 1, ""), ("a", 2, "")).repartition(2).select(failing_expr),
        )
    assert collect_sorted_rows(store.read("games")) == [("a", 1, "old")]


def test_validated_rows_are_routed_to_table_or_quarantine(store, frame):
    def make_validated_rows(*records):
        return ValidatedRows(
            frame(*records), ["sport", "id"], ["sport"], reason="value"
        )

    assert collect_sorted_rows(
        store.save("games", make_validated_rows(("a", 1, None), ("b", 2, "torn")))
    ) == [("a", 1)]
    assert collect_sorted_rows(store.quarantine("games").read()) == [("b", "torn")]
    assert store.save("games", make_validated_rows()).isEmpty()
    assert store.quarantine("games").read().isEmpty()


def test_partially_written_version_is_not_served_or_reused(store, frame, tmp_path):
    def make_writer(value, interrupt=False):
        def write(staging_store):
            staging_store.save("first", frame(("a", 1, value)))
            if interrupt:
                raise InterruptedError
            staging_store.save("second", frame(("a", 1, value)))
            return {"value": value}

        return write

    assert store.publish("v9", make_writer("earlier"))
    mtimes_after_v9 = get_file_mtimes(tmp_path)
    with pytest.raises(InterruptedError):
        store.publish("v10", make_writer("torn", interrupt=True))
    with pytest.raises(FileNotFoundError):
        store.version("v10")
    assert store.versions() == ["v9"]

    assert store.publish("v10", make_writer("whole"))
    mtimes_after_v10 = get_file_mtimes(tmp_path)
    assert not store.publish("v10", make_writer("again"))
    assert get_file_mtimes(tmp_path) == mtimes_after_v10
    assert mtimes_after_v9.items() <= mtimes_after_v10.items()
    assert collect_sorted_rows(store.version("v10").read("first"), "value") == [
        ("whole",)
    ]
    assert (store.versions(), store.notes("v10")) == (["v9", "v10"], {"value": "whole"})


def test_folder_is_unused_only_when_no_table_or_quarantine_references_it(store, frame):
    df = frame(("a", 1, None), ("b", 2, "torn"))
    store.save("games", ValidatedRows(df, ["sport", "id"], ["sport"], reason="value"))
    store.save("games", df)
    assert store.unused_folders() == []
    replaced_paths = store.table("games").live_paths()
    store.save("games", df)
    assert store.unused_folders() == replaced_paths


def test_copied_store_reads_its_own_files(spark, store, frame, tmp_path):
    df = frame(("a", 1, None), ("b", 2, "torn"))
    store.save("games", ValidatedRows(df, ["sport", "id"], ["sport"], reason="value"))
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "a store", tmp_path / "copy"))
    )
    for copied_df in (
        copied_store.read("games"),
        copied_store.quarantine("games").read(),
    ):
        assert copied_df.count() == 1 and all(
            "/copy/" in path for path in copied_df.inputFiles()
        )


def test_second_writer_cannot_overwrite_commit_marker(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for revision in range(1, 12):
        assert folder.last_number(".json") == revision - 1
        folder.create_json(f"{revision}.json", {"writer": 1})
    with pytest.raises(FileExistsError):
        folder.create_json("11.json", {"writer": 2})
    assert folder.read_json("11.json") == {"writer": 1}


def test_path_traversal_and_missing_table_raise_errors(store):
    with pytest.raises(ValueError):
        store.table("../elsewhere")
    with pytest.raises(FileNotFoundError):
        store.read("absent")
