"""Test the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, spark_partition_id

from coverline import warehouse
from coverline.jobs import forecasts, silver, upkeep
from coverline.operators.hot_keys import splittable_join, with_key_summary
from coverline.operators.sequences import partition_by_block
from coverline.plans import games, odds, scores
from coverline.plans.history import History
from coverline.refresh import refresh
from coverline.sources.inputs import Inputs
from coverline.sources.store import Store
from tests.support import assert_matches_sql, write_inputs
from tests.test_warehouse import assert_matches_full_rebuild, read_sample_tables

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.maxMetadataStringLength": "5000",
    "spark.sql.debug.maxToStringFields": "500",
}


@pytest.fixture(scope="module")
def session(spark):
    """Create a session that simulates large inputs by disabling auto-broadcast and coalescing."""
    isolated_session = spark.newSession()
    for key, value in NO_BROADCAST_CONF.items():
        isolated_session.conf.set(key, value)
    return isolated_session


@pytest.fixture
def inputs(session, data_root):
    return Inputs(session, str(data_root / "sf0.01"))


@pytest.fixture
def executed_plan(capsys):
    def execute_and_check_plan(df, num_bloom_filters=0):
        df.collect()
        df.explain()
        plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
        assert not re.search("Cartesian|NestedLoop|EvalPython|SinglePartition", plan)
        assert (
            plan.count("BroadcastHashJoin")
            == plan.count("partial_bit_or")
            == num_bloom_filters
        )
        return plan

    return execute_and_check_plan


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def test_closing_lines_shuffle_once_and_compute_only_required_averages(
    inputs, executed_plan
):
    plan = executed_plan(silver.closing_lines(inputs.spark, inputs.folder))
    assert (count_shuffles(plan), plan.count("partial_avg")) == (1, 16)
    assert "market_last_update" not in plan


def test_team_games_scan_events_and_odds_once(inputs, executed_plan):
    plan = executed_plan(History(inputs).team_games)
    assert (
        len(find_file_scans(plan, "feed_events"))
        == len(find_file_scans(plan, "odds_quotes"))
        == 1
    )
    assert any(
        "GreaterThanOrEqual(kickoff_datetime" in scan
        for scan in find_file_scans(plan, "team_scores")
    )


def test_per_sport_limit_is_applied_before_shuffle(inputs, executed_plan):
    plan = executed_plan(games.limit_games_per_sport(History(inputs).team_games, 5))
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)


def test_response_bodies_and_score_pages_are_parsed_once(inputs, executed_plan):
    quotes_df = odds.quotes(
        odds.parse_odds_responses(inputs.read("odds_responses"))
    ).accepted()
    plan = executed_plan(quotes_df)
    # Expect one typed parse, plus a string fallback that runs only on a schema mismatch.
    parse_types = re.findall(
        r"from_json\(StructField\(fields,MapType\(StringType,(\w+)", plan
    )
    assert (count_shuffles(plan), parse_types) == (0, ["StructType", "StringType"])
    scores_df = scores.team_scores(inputs.read("score_pages")).accepted()
    assert executed_plan(scores_df).count("<table") == 1


def is_prefiltered_before_shuffle(plan, scan):
    """Return whether the nearest join or shuffle above a scan is the Bloom filter join."""
    plan_prefix = plan[: plan.index(scan)]
    return (
        re.findall(r"BroadcastHashJoin|- Exchange ", plan_prefix)[-1]
        == "BroadcastHashJoin"
    )


def test_only_odds_from_selected_snapshots_are_shuffled(inputs, executed_plan):
    quotes_df = odds.quotes_from_snapshots(
        inputs.read("feed_events"), inputs.read("odds_snapshots")
    )
    plan = executed_plan(quotes_df, num_bloom_filters=1)
    (snapshot_scan,) = find_file_scans(plan, "odds_snapshots")
    assert "bookmakers" in snapshot_scan and is_prefiltered_before_shuffle(
        plan, snapshot_scan
    )


def test_stored_odds_are_looked_up_only_for_failed_requests(inputs, executed_plan):
    responses_df = odds.parse_odds_responses(inputs.read("odds_responses"))
    stored_df = inputs.read("odds_quotes")
    plan = executed_plan(
        odds.select_replacement_quotes(responses_df, stored_df).accepted(),
        num_bloom_filters=1,
    )
    assert is_prefiltered_before_shuffle(plan, *find_file_scans(plan, "odds_quotes"))
    no_failures = odds.select_replacement_quotes(
        responses_df.where("error_code IS NULL"), stored_df
    )
    assert not find_file_scans(executed_plan(no_failures.accepted()), "odds_quotes")


def ancestors(plan, scan):
    """Yield the ancestor nodes of each occurrence of ``scan`` in the plan, nearest first."""
    path = []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [node for node in path if node[0] < depth]
        if scan in line:
            yield "\n".join(node for _, node in reversed(path))
        path.append((depth, line))


@pytest.fixture(scope="module")
def later_delivery(session, data_root, tmp_path_factory):
    """Load two batches and return the store and the second (incremental) load's write plans."""
    tmp_dir = tmp_path_factory.mktemp("deliveries")
    sample_dir = str(data_root / "sf0.001")
    tables = read_sample_tables(sample_dir)
    raw_table_names = ("score_pages", "event_responses", "odds_responses")
    half_sample_dir = write_inputs(
        tmp_dir / "half",
        **tables | {name: tables[name][::2] for name in raw_table_names},
    )
    store = Store(session, str(tmp_dir / "store"))
    plans = []

    def load_batch(inputs):
        refresh(inputs, store)
        warehouse.append_odds(inputs, store)

    def capture_plan_and_write(writer, path, write=DataFrameWriter.parquet, **options):
        plans.append(writer._df._jdf.queryExecution().simpleString())
        write(writer, path, **options)

    load_batch(Inputs(session, half_sample_dir))
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        load_batch(Inputs(session, sample_dir))
    assert_matches_full_rebuild(store, sample_dir)
    return store, "\n".join(plans)


def get_base_data_folder(store, name):
    """Return the name of the folder holding a table's base data, written before any merge."""
    table_store = (
        store.version(store.versions()[0]) if name in warehouse.SILVER_TABLES else store
    )
    return table_store.table(name).live_paths()[0].rpartition("/")[2]


@pytest.mark.parametrize(
    "name",
    [
        *warehouse.BRONZE_TABLES.values(),
        "silver_events_lookup",
        "silver_event_odds",
        warehouse.RUNNING_ODDS_TABLE,
    ],
)
def test_incremental_load_does_not_shuffle_full_stored_tables(later_delivery, name):
    store, plans = later_delivery
    scan_ancestors = ancestors(plans, get_base_data_folder(store, name))
    nearest_ops = {
        re.search("BroadcastHashJoin|Exchange", nodes)[0] for nodes in scan_ancestors
    }
    assert nearest_ops == {"BroadcastHashJoin"}


@pytest.mark.parametrize(
    "name, column",
    [
        ("bronze_scores", "sport"),
        ("bronze_events", "query_date"),
        ("silver_events_lookup", "season"),
        ("silver_event_odds", "sport"),
    ],
)
def test_incremental_load_pushes_down_key_range_to_file_scans(
    later_delivery, name, column
):
    store, plans = later_delivery
    assert re.search(
        rf"{get_base_data_folder(store, name)}.*GreaterThanOrEqual\({column},", plans
    )


def test_upsert_odds_does_not_sort_history_or_flattened_quotes(
    inputs, tmp_path, monkeypatch
):
    store = Store(inputs.spark, str(tmp_path))
    plans = []

    def capture_plan_and_write(writer, path, write=DataFrameWriter.parquet, **options):
        plans.append(writer._df._jdf.queryExecution().simpleString())
        write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    merged_df = upkeep.upsert_odds(inputs.spark, inputs.folder, store.root)
    explode_ancestors = [
        nodes for plan in plans for nodes in ancestors(plan, "Generate explode(")
    ]
    assert explode_ancestors and not any("Sort" in nodes for nodes in explode_ancestors)
    report_plan = merged_df._jdf.queryExecution().simpleString()
    scan_ancestors = ancestors(report_plan, get_base_data_folder(store, "bronze_odds"))
    nearest_ops = {
        re.search("BroadcastHashJoin|Exchange", nodes)[0] for nodes in scan_ancestors
    }
    assert nearest_ops == {"BroadcastHashJoin"}
    assert_matches_sql(merged_df, "upsert_odds", inputs.folder)


def test_market_forecasts_scan_odds_once(inputs, executed_plan):
    plan = executed_plan(forecasts.market_forecasts(inputs.spark, inputs.folder))
    assert len(find_file_scans(plan, "odds_quotes")) == 1


def test_hot_key_is_distributed_evenly_across_partitions(session):
    df = (
        session.range(90_000)
        .selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
        .repartition("key")
    )
    partitioned_df = partition_by_block(df, ["key"], floor(col("id") / 100))
    summarized_df = with_key_summary(df, ["key"], "id", last=F.max("id"))
    for result_df in (partitioned_df, summarized_df):
        sizes = [
            size
            for _, size in result_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert max(sizes) < 1.25 * sum(sizes) / 8


def test_skew_join_splits_hot_key_even_between_two_aggregations(session, executed_plan):
    key = expr("IF(id % 3 = 0, 0, nullif(id, 1))")
    df = session.range(90_000, numPartitions=8).withColumn("key", key)
    joined_df = splittable_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(
        joined_df.groupBy("key").agg(F.max("id"), F.max("count"))
    )
