"""Test feature and report queries on small synthetic datasets against hand-computed values."""

import math

import pytest

from formcast.queries.catalog import QUERIES
from formcast.sources.schemas import GAME_LOGS, PLAYERS, SHOTS, TEAM_GAMES
from tests.helpers import write_records
from tests.test_features import date_from_offset, shot


def log(number, **figures):
    game = {
        "game_id": f"g{number}",
        "season_id": "22023",
        "game_date": str(date_from_offset(number)),
    }
    return {"player_id": 1, **game, **figures}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query and collects the given columns in sorted order.

    The first column is only a sort key and is dropped from the returned rows. Every game log is
    written twice to simulate duplicate delivery.
    """

    def run_query(query_name, columns, logs, extra_tables=()):
        for table, records in [(GAME_LOGS, logs[::-1] + logs), *extra_tables]:
            write_records(table.path(str(tmp_path)), table, records)
        result_df = QUERIES[query_name](spark, str(tmp_path)).select(*columns.split())
        rows = result_df.orderBy(*result_df.columns).collect()
        return [pytest.approx(row[1:], abs=1e-4) for row in rows]

    return run_query


def test_opponent_context_uses_only_prior_dates(run):
    def make_team_game(number, season, rating, pace):
        stats = {"off_rating": rating, "def_rating": rating + 1, "pace": pace}
        return log(
            number, team_id=9, team_abbreviation="BBB", season_id=season, **stats
        )

    team_games = [
        make_team_game(-200, "22022", 50, 90),
        *[make_team_game(0, "22023", 100, math.nan)] * 2,
    ]
    team_games += [
        make_team_game(1, "22023", 110, 96),
        make_team_game(2, "22023", 999, 999),
    ]
    logs = [
        log(0, matchup="A @ BBB"),
        log(2, matchup="A vs. BBB "),
        log(3, matchup="A @ bbb"),
    ]
    columns = "game_date opp_off_rating opp_def_rating opp_pace_last_10"
    actual = run("opponent_context", columns, logs, [(TEAM_GAMES, team_games)])
    assert actual == [(None, None, 90), (105, 106, 93), (None, None, None)]


def test_matchup_history_counts_meetings_with_null_stats(run):
    games = [
        ("A @ B", 10),
        ("A @ C", 99),
        ("Z vs. B", 20),
        ("A @ B", None),
        ("A @ B", 60),
    ]
    games += [("A @ B", 0), (None, 5), (None, 5)]
    logs = [log(n, matchup=matchup, pts=pts) for n, (matchup, pts) in enumerate(games)]
    columns = "game_date prior_meetings pts_vs_opponent_avg pts_vs_opponent_last_3"
    no_history = (0, None, None)
    expected = [
        no_history,
        no_history,
        (1, 10, 10),
        (2, 15, 15),
        (3, 15, 15),
        (4, 30, 40),
        no_history,
        no_history,
    ]
    assert run("matchup_history", columns, logs) == expected


def test_efficiency_rates_exclude_games_with_missing_inputs(run):
    logs = [
        log(0, pts=30, fga=10, fta=25, fgm=4, fg3m=2, ast=3, minutes=24),
        log(1, pts=10, fga=30, fta=None, fgm=5, fg3m=0, ast=9, minutes=math.nan),
        log(2, pts=99, fga=1, fta=1),
    ]
    columns = "game_date true_shooting effective_fg assist_rate pts_per_minute ft_rate"
    expected = [
        (None,) * 5,
        (30 / 42, 0.5, 6, 1.25, 2.5),
        (30 / 42, 0.25, 6, 1.25, 2.5),
    ]
    assert run("efficiency_rates", columns, logs) == expected


@pytest.mark.parametrize(("usual", "unusual"), [(10, 30), (30, 10)])
def test_streak_requires_two_games_beyond_one_stddev(run, usual, unusual):
    logs = [log(n, pts=pts) for n, pts in enumerate([usual] * 3 + [unusual] * 2 + [0])]
    columns = "game_date pts_std after_hot_game hot_streak cold_streak consistency"
    is_hot, stddev = unusual > usual, math.sqrt(120)
    assert run("streak_features", columns, logs)[3:] == [
        (0, False, False, False, None),
        (10, is_hot, False, False, (3 * usual + unusual) / 40),
        (stddev, is_hot, is_hot, not is_hot, (3 * usual + 2 * unusual) / 5 / stddev),
    ]


def test_home_advantage_requires_home_and_away_games(run):
    games = [
        ("A vs. B", 20),
        ("A vs. B", None),
        ("A VS. B", 12),
        (None, 16),
        ("A vs. B", 99),
    ]
    logs = [log(n, matchup=matchup, pts=pts) for n, (matchup, pts) in enumerate(games)]
    actual = run(
        "home_advantage", "game_date home_games away_games pts_home_advantage", logs
    )
    assert actual == [(0, 0, None), (1, 0, None), (2, 0, None), (2, 1, 8), (2, 2, 6)]


def test_recent_workload_counts_games_in_prior_seven_days(run):
    logs = [
        *map(log, (0, 1, 7, 8, 16)),
        log(7, game_id="second"),
        log(17, game_date="TBD"),
    ]
    actual = run("recent_workload", "game_date games_last_7_days", logs)
    assert actual == [(0,), (1,), (2,), (2,), (3,), (0,)]


def test_autocorrelation_of_alternating_series_with_null(run):
    logs = [log(n, pts=pts) for n, pts in enumerate([1, 3, None, 1, 3])]
    bands = [
        0.98 * math.sqrt(1 + 2 * sum_of_squares)
        for sum_of_squares in (0, 0.5625, 0.8125)
    ]
    expected = [(1, 0), (-0.75, bands[0]), (0.5, bands[1]), (-0.25, bands[2])]
    assert run("autocorrelation_top_players", "lag acf band", logs) == expected


def test_hot_hand_effect_measures_next_game(run):
    logs = [log(n, pts=pts) for n, pts in enumerate([10, 10, 10, 30, 18])]
    columns = "target hot_n normal_n hot_mean normal_mean difference difference_pct"
    no_data = (0, 0, None, None, None, None)
    assert run("hot_hand_effect", columns, logs) == [
        no_data,
        (1, 4, 18, 15, 3, 20),
        no_data,
    ]


def test_rest_impact_excludes_first_games_and_long_breaks(run):
    logs = [
        log(n, pts=pts)
        for n, pts in {0: 99, 1: 10, 2: 20, 4: 7, 104: 8, 205: 99}.items()
    ]
    assert run("rest_impact", "rest_group n mean_pts", logs) == [
        (2, 15),
        (1, 7),
        (1, 8),
    ]


def test_back_to_back_effect_treats_first_game_as_rested(run):
    logs = [log(n, pts=pts) for n, pts in {0: 18, 1: 15, 3: 22}.items()]
    columns = "stat normal_n normal_mean normal_std b2b_n b2b_mean b2b_std change_pct"
    assert run("back_to_back_effect", columns, logs)[3] == (
        2,
        20,
        math.sqrt(8),
        1,
        15,
        None,
        -25,
    )


def test_reconciliation_labels_each_discrepancy_type(run):
    logs = [
        log(0, fga=2, fgm=2),
        log(1, fga=1, fgm=0),
        log(2, fga=3),
        log(3, fga=0),
        log(4),
    ]
    shots = [shot(game, "Mid-Range") for game in (0, 0, 1, 4, 5)]
    columns = "game_id problem chart_fga log_fga"
    actual = run("reconcile_shots_with_logs", columns, logs, [(SHOTS, shots)])
    assert actual == [
        ("mismatch", 1, 1),
        ("no_chart", None, 3),
        ("orphan_shots", 1, None),
    ]


def test_usage_rate_is_share_of_lineup_plays_per_minute(run):
    def make_box_score(number, player_id, minutes, fga, matchup="A @ B", fta=0):
        stats = {"minutes": minutes, "fga": fga, "fta": fta, "tov": 0}
        return log(number, player_id=player_id, matchup=matchup, **stats)

    # Player 1 has 30 plays in 20 minutes and the lineup has 40 in 80, giving a usage rate of 60.
    # Player 2's usage rate is 20 / 3.
    logs = [
        make_box_score(0, 1, 20, 19, fta=25),
        make_box_score(0, 2, 60, 10),
        make_box_score(0, 3, math.nan, 99),
    ]
    logs += [
        make_box_score(0, 4, 10, 99, "B vs. A"),
        make_box_score(1, 1, 0, 5),
        make_box_score(2, 1, 10, 5),
        make_box_score(3, 1, 9, 9, None),
    ]
    logs += [
        make_box_score(4, 1, 1, 1),
        make_box_score(4, 2, 1, 1),
        make_box_score(4, 3, 1, 1),
    ]
    actual = run("teammate_context", "player_id game_id usage_rate_last_5", logs)
    assert actual == [
        *[("g0", None), ("g1", 60), ("g2", 60), ("g3", 40), ("g4", 40)],
        *[("g0", None), ("g4", 20 / 3), ("g0", None), ("g4", None), ("g0", None)],
    ]


@pytest.mark.usefixtures("split_everything")
def test_starters_out_looks_back_five_team_games_within_season(run):
    logs = [log(n, matchup="A @ B", minutes=5) for n in range(8)]
    logs += [log(8, matchup="A @ B", season_id="22024"), log(9, matchup=" ")]
    # Player 2 qualifies as a starter from the second game on, then has one box score with an
    # invalid date and one for another team.
    starter = {"player_id": 2, "minutes": 40, "matchup": "A @ B"}
    logs += [log(0, **starter), log(1, **starter), log(3, game_date="TBD", **starter)]
    logs += [log(4, **starter | {"matchup": "B vs. A"})]
    actual = run("teammate_context", "player_id game_id starters_out", logs)
    expected = [0, 0, 1, 0, 0, 1, 1, 0, 0, None]
    assert actual[:10] == [
        (f"g{number}", starters_out) for number, starters_out in enumerate(expected)
    ]


def test_home_away_effect_counts_duplicates_and_treats_malformed_matchups_as_away(run):
    games = [("A vs. B", 30), ("A vs. B", None), ("A vs B", 10), (None, 14)]
    logs = [
        log(n, matchup=matchup, pts=pts, reb=0)
        for n, (matchup, pts) in enumerate(games)
    ]
    columns = "stat home_n away_n home_mean away_mean difference difference_pct"
    no_data = (0, 0, None, None, None, None)
    expected = [*[no_data] * 3, (2, 4, 30, 12, 18, 150), (4, 4, 0, 0, 0, None)]
    assert run("home_away_effect", columns, logs) == expected


def test_monthly_profile_aggregates_across_years_and_excludes_offseason(run):
    pts_by_date = {
        "OCT 30, 2021": 10,
        "2022-10-01": 20,
        "Apr 03, 2021": 7,
        "2020-08-01": 99,
        "TBD": 99,
    }
    logs = [
        log(n, game_date=date, pts=pts)
        for n, (date, pts) in enumerate(pts_by_date.items())
    ]
    actual = run("monthly_profile", "season_month month_name n mean_pts mean_reb", logs)
    assert actual == [("Oct", 4, 15, None), ("Apr", 2, 7, None)]


def test_variation_by_minutes_uses_right_closed_bins(run):
    games = [(0, 99), (10, 2), (1, 6), (48, 0), (49, 99), (math.nan, 99)]
    logs = [log(n, minutes=minutes, pts=pts) for n, (minutes, pts) in enumerate(games)]
    actual = run(
        "variation_by_minutes", "n minutes_group mean_value std_value cv", logs
    )
    stddev = math.sqrt(16 / 3)
    assert actual == [("30+ min", 0, 0, 0), ("<10 min", 4, stddev, stddev / 4)]


def test_scoring_outliers_include_both_tails_and_rank_by_signed_z_score(run):
    pts_by_player = {1: [10] * 8 + [1], 2: [10] * 8 + [28], 3: [5, 5]}
    logs = [
        log(n, player_id=player_id, pts=pts)
        for player_id, points in pts_by_player.items()
        for n, pts in enumerate(points)
    ]
    actual = run(
        "scoring_outliers",
        "player_id pts_mean pts_std z_score top_rank outlier_pct",
        logs,
    )
    assert actual == [(9, 3, -8 / 3, 2, 10), (12, 6, 8 / 3, 1, 10)]


def test_zone_efficiency_breaks_ties_by_name_and_ranks_null_rates_last(run):
    outcomes = [
        ("b", 1),
        ("b", 0),
        ("B", 0),
        ("B", 1),
        ("B", None),
        ("", None),
        ("c", 1),
    ]
    extra_tables = [
        (SHOTS, [shot(0, zone, made) for zone, made in [*outcomes, (None, 1)]])
    ]
    actual = run(
        "zone_efficiency",
        "rank zone n_shots share_pct attempts fg_pct",
        [],
        extra_tables,
    )
    expected = [("c", 1, 12.5, 1, 100), ("B", 3, 37.5, 2, 50), ("b", 2, 25, 2, 50)]
    assert actual == [*expected, ("", 1, 12.5, 0, None)]


def test_distance_efficiency_requires_100_non_null_outcomes(run):
    shots = [shot(0, None, int(n < 37), distance=200) for n in range(100)]
    shots += [shot(0, None, 1 if n else None, distance=3) for n in range(100)]
    columns = "attempts shot_distance makes fg_rate"
    assert run("distance_efficiency", columns, [], [(SHOTS, shots)]) == [
        (200, 37, 0.37)
    ]


def test_shot_density_grid_includes_max_in_last_bin_and_drops_sparse_cells(run):
    x_coords = [0] * 99 + [10] * 60 + [19] * 40 + [290] * 50 + [300] * 51
    shots = [shot(0, None, None) | {"loc_x": x, "loc_y": 7} for x in x_coords]
    actual = run(
        "shot_density_grid", "grid x_bin y_bin x_lo y_lo n", [], [(SHOTS, shots)]
    )
    assert actual == [(2, 1, 10, 7, 100), (30, 1, 290, 7, 101)]


def test_zone_share_by_season_fills_missing_zones_with_zero(run):
    season_zones = [("2019-20", "a")] * 3 + [
        ("2019-20", "b"),
        ("2019-20", None),
        ("2020-21", "b"),
    ]
    shots = [shot(0, zone) | {"season": season} for season, zone in season_zones]
    actual = run(
        "zone_share_by_season", "season zone n_shots share_pct", [], [(SHOTS, shots)]
    )
    assert actual == [("a", 3, 75), ("b", 1, 25), ("a", 0, 0), ("b", 1, 100)]


def test_min_history_filter_ignores_duplicates_and_invalid_dates(run):
    logs = [log(n, pts=n) for n in range(10)] + [log(n, player_id=2) for n in range(9)]
    logs += [log(9, player_id=2, game_date="TBD")]
    actual = run("min_history_filter", "player_id game_num player_games pts", logs)
    assert actual == [(n + 1, 10, n) for n in range(10)]


@pytest.fixture
def forecast_games():
    """Return logs for three warm-up games and three evaluated games.

    The forecasts are 10, 12.5 and 12 points against actuals of 20, 0 and 15. A four-minute game
    between the last two is excluded from evaluation but still counts as history.
    """
    pts_by_day = {0: 10, 1: 10, 2: 10, 3: 20, 5: 0, 6: 20, 10: 15}
    return [
        log(
            n,
            pts=pts,
            minutes=4 if n == 6 else 30,
            matchup="A vs. B" if n == 3 else "A @ B",
        )
        for n, pts in pts_by_day.items()
    ]


def test_worst_predictions_rank_by_absolute_error_and_preserve_sign(
    run, forecast_games
):
    columns = "rank error error_pct recent_min_avg is_home rest_days"
    expected = [(12.5, None, 30, 0, 2), (-10, -50, 30, 1, 1), (-3, -20, 24.8, 0, 4)]
    assert run("worst_predictions", columns, forecast_games) == expected


def test_error_by_situation_groups_same_games_by_venue_and_by_rest(run, forecast_games):
    rest_columns = " ".join(f"rest_{days}_mae" for days in range(4))
    columns = f"target home_mae away_n away_mae venue_gap {rest_columns}"
    expected = (10, 2, 7.75, 2.25, None, 10, 12.5, 3)
    assert run("error_by_situation", columns, forecast_games) == [expected]


def test_forecast_bias_audit_reports_bias_direction(run, forecast_games):
    columns = "target n mean_predicted bias bias_pct verdict range_passed"
    expected = (3, 11.5, -1 / 6, -10 / 7, "under-predicting", True)
    assert run("forecast_bias_audit", columns, forecast_games) == [expected]


def test_sliced_metrics_exclude_zero_actuals_from_mape(run, forecast_games):
    extra_tables = [(PLAYERS, [{"player_id": 1, "listed_position": " CENTER-Forward"}])]
    actual = run(
        "sliced_metrics", "slice label n mae r2 mape", forecast_games, extra_tables
    )
    overall_metrics = (3, 8.5, 1 - 265.25 / (650 / 3), 35)
    assert actual == [
        *[("all", *overall_metrics), ("center", *overall_metrics)],
        *[("1", 1, 10, None, 50), ("2", 1, 12.5, None, None), ("3+", 1, 3, None, 20)],
        ("all", *overall_metrics),
        *[("away", 2, 7.75, 1 - 165.25 / 112.5, 20), ("home", 1, 10, None, 50)],
    ]
