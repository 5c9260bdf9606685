"""Box score tests on the synthetic league, with hand-computed expected values."""

from __future__ import annotations

from coverline.jobs import silver
from coverline.sources.store import Store
from tests.league import CROSSWALK, event, make_game
from tests.support import collect_sorted_rows, write_inputs


def test_parses_stats_and_quarantines_conflicting_records(spark, tmp_path):
    stat_cases = {
        "team_first_downs": (" +21.9 ", 21),
        "team_total_yards": ("2147483648", None),
        "team_pass_yards": ("1e2", None),
        "team_rush_yards": ("-3", -3),
        "team_turnovers": (None, 0),
        "team_turnovers_d": ("none", None),
        "team_first_downs_d": (None, None),
        "expected_points_offense": ("-1.25", -1.25),
        "expected_points_defense": ("9" * 400, None),
        "expected_points_special_teams": ("NaN", None),
    }
    raw_stats, expected_stats = zip(*stat_cases.values())
    scores = [
        *make_game(1, **dict(zip(stat_cases, raw_stats))),
        *make_game(2),
        *make_game(2),
        *make_game(2, "24.0"),
    ]
    scores += [
        *make_game(3),
        make_game(3, "25")[0],
        *make_game(3, "Canceled", None),
        *make_game(4),
        *make_game(5),
    ]
    tables = {
        "team_scores": scores,
        "feed_events": [*map(event, (1, 2, 3, 4)), event(5, id="e4")],
    }
    input_dir = write_inputs(tmp_path, team_crosswalk=CROSSWALK, **tables)
    store = Store(spark, str(tmp_path / "store"))
    box_scores_df = silver.silver_box_scores(spark, input_dir, store.root)

    valid_keys = [
        " ".join(row) for row in collect_sorted_rows(box_scores_df, "event_id", "team")
    ]
    assert valid_keys == ["e1 ash", "e1 zed", "e2 ash", "e2 zed", "e3 zed"]
    assert (
        collect_sorted_rows(box_scores_df.where("event_id = 'e1'"), *stat_cases)
        == [expected_stats] * 2
    )
    rejects = collect_sorted_rows(
        store.quarantine("silver_box_scores").read(), "event_id", "reject_reason"
    )
    assert rejects == [("e3", "figures_differ")] * 2 + [("e4", "several_games")] * 4
