"""Tests for input table formats, settings and the CLI."""

from __future__ import annotations

import json
import os
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from coverline import Settings, cli
from coverline.jobs import all_jobs
from coverline.runtime import shared_folder, sized_to_machine
from coverline.sources.inputs import Inputs
from tests.support import parse_datetime, collect_sorted_rows, write_inputs


def test_reads_manually_maintained_tables_from_csv(spark, tmp_path):
    (tmp_path / "extra_probes.csv").write_text(
        "sport,kickoff_datetime\npro,2024-03-10 02:30:00\n"
    )
    (tmp_path / "team_crosswalk.csv").write_text(
        "sport,code,name,first,second\npro,abc,Abc,,\n"
    )
    inputs = Inputs(spark, str(tmp_path))
    assert collect_sorted_rows(inputs.read("extra_probes")) == [
        ("pro", parse_datetime("2024-03-10 02:30"))
    ]
    with pytest.raises((PySparkException, Py4JJavaError)):
        inputs.read("team_crosswalk").collect()
    with pytest.raises(FileNotFoundError, match="score_pages"):
        inputs.read("score_pages")


def test_reads_responses_from_json_lines(spark, tmp_path):
    record = {
        "response_id": 4,
        "sport": "pro",
        "fetched_at": "2025-01-02T03:04:05",
        "body": "{",
    }
    (tmp_path / "event_responses.jsonl").write_text(json.dumps(record))
    responses_df = Inputs(spark, str(tmp_path)).read("event_responses")
    assert collect_sorted_rows(responses_df) == [
        (4, "pro", parse_datetime("2025-01-02 03:04:05"), "{")
    ]


def test_derives_landed_file_metadata_from_partition_paths(spark, tmp_path):
    request_dir = (
        "sport=pro a+b/event_id=e1/days_back=3/commence_time_0=2025-01-31 18%3A00%3A00"
    )
    for partition_dir, filename in (
        (request_dir, "17.json"),
        ("sport=other", "18.json"),
    ):
        path = tmp_path / "odds_responses" / partition_dir / filename
        path.parent.mkdir(parents=True)
        path.write_text('{\n"é": 1}', encoding="utf-8")
        os.utime(path, (0, 1_700_000_000))
    assert collect_sorted_rows(
        Inputs(spark, str(tmp_path), ["pro a+b"]).landed("odds_responses")
    ) == [
        (
            17,
            "pro a+b",
            "e1",
            3,
            parse_datetime("2025-01-31 18:00"),
            parse_datetime("2023-11-14 22:13:20"),
            '{\n"é": 1}',
        )
    ]


def test_delivery_id_depends_on_row_content_not_files(spark, tmp_path):
    def get_delivery_id(subdir, *bodies, **overrides):
        pages = [{"page_id": len(body), "html": body} | overrides for body in bodies]
        inputs = Inputs(spark, write_inputs(tmp_path / subdir, score_pages=pages))
        return inputs.delivery("score_pages")

    original_id = get_delivery_id("first", "a", "bb")
    assert (
        get_delivery_id("copied", "bb", "a", fetched_at=parse_datetime("2025-01-01"))
        == original_id
    )
    other_ids = {
        get_delivery_id("edited", "a", "bc"),
        get_delivery_id("short", "a"),
        get_delivery_id("none"),
    }
    assert len(other_ids - {original_id}) == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session({}))


def test_shuffle_partition_sizing_is_temporary_and_respects_explicit_config(spark):
    session = spark.newSession()
    key = "spark.sql.shuffle.partitions"
    session.conf.set(key, "3")
    with sized_to_machine(session):
        assert session.conf.get(key) == "3"
    session.conf.unset(key)
    with sized_to_machine(session):
        assert session.conf.get(key) == str(spark.sparkContext.defaultParallelism)
    assert session.conf.get(key) == "200"


def test_settings_reject_inconsistent_values():
    assert Settings.from_json('{"form_windows": [3, 7, 9]}').form_windows == (3, 7, 9)
    with pytest.raises(ValueError, match="closing_days"):
        Settings(lookback_days=(2, 5))


def test_every_job_has_a_cli_subcommand():
    parser = cli.build_parser()
    for name, job in all_jobs().items():
        assert parser.parse_args([name, "--input", "tables"]).job is job
    assert "bootstrap_win_rate" in parser.format_help()


def test_cli_runs_job_with_settings_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    team = {"sport": "pro", "sports_odds_name": "Ashby Owls", "sports_ref_name": "ash"}
    input_dir = write_inputs(tmp_path / "in", team_crosswalk=[team])
    settings_path = tmp_path / "settings.json"
    output_dir = str(tmp_path / "out")
    settings_path.write_text('{"first_season": 2030, "current_season": 2031}')
    cli.main(
        [
            "page_manifest",
            "--input",
            input_dir,
            "--settings",
            str(settings_path),
            "--output",
            output_dir,
        ]
    )
    paths = collect_sorted_rows(spark.read.parquet(output_dir), "page_path")
    assert paths == [("/teams/ash/2030.htm",), ("/teams/ash/2031.htm",)]
