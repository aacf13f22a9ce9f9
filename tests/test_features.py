"""Worked examples of the features, the layout of their table, and the shape of its plan."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from formcast.features import calendar, player, shots, table
from formcast.operators.frames import extend
from formcast.operators.history import with_history_features
from formcast.plans import features as jobs
from formcast.queries import features as queries
from formcast.session import session_settings
from formcast.settings import SplitDates
from formcast.sources.schemas import GAME_LOGS, GAME_SCHEDULE, SHOTS
from tests.helpers import assert_same_rows, column, make_typed_df

POINTS = [10, 12, 14, 20, 8, 16, 30]


def date_from_offset(number):
    return date(2024, 1, 1) + timedelta(number)


def make_logs_df(spark, days=range(7), **figures):
    records = (
        {
            "player_id": 1,
            "game_id": f"g{n}",
            "season_id": "22023",
            "game_date": str(date_from_offset(n)),
        }
        | {name: values[place] for name, values in figures.items()}
        for place, n in enumerate(days)
    )
    return make_typed_df(spark, GAME_LOGS, records)


def shot(game, zone, made=1, distance=1):
    return {
        "player_id": 1,
        "game_id": f"g{game}",
        "game_date": date_from_offset(game).strftime("%Y%m%d"),
        "shot_zone_basic": zone,
        "shot_distance": distance,
        "shot_attempted_flag": 1,
        "shot_made_flag": made,
    }


@pytest.mark.parametrize(
    ("features", "name", "expected"),
    [
        (
            player.rolling_mean_features(),
            "pts_last_5",
            [None, 10, 11, 12, 14, 12.8, 14],
        ),
        (player.trends(), "pts_trend", [0, 0, 2, 2, 3.2, 0.4, 0.2]),
        (player.trends(min_periods=5), "pts_trend", [0, 0, 0, 0, 0, 0.4, 0.2]),
        (player.trends(), "pts_volatility", [0, 0, 1.4142, 2, 4.3205, 4.6043, 4.4721]),
        (
            player.season_mean_features(),
            "pts_season_avg",
            [0, 10, 11, 12, 14, 12.8, 13.3333],
        ),
        (
            player.momentum_features(),
            "pts_hot_hand_score",
            [0, 0, 0, 0, 0, 0.0937, 0.1],
        ),
        (player.momentum_features(), "pts_hot_hand_binary", [0] * 7),
    ],
)
def test_seven_games(spark, features, name, expected):
    result = player.compute_game_features(
        make_logs_df(spark, pts=POINTS), features
    ).select("game_date", name)
    assert column(result, name, "game_date") == pytest.approx(expected, abs=1e-4)


def test_rest_and_quality_flags(spark):
    logs = make_logs_df(spark, days=[0, 1, 4, 19], minutes=[5.0, 4.0, None, 30.0])
    games = extend(
        with_history_features(logs, player.PLAYER_TIMELINE, player.game_context()),
        player.quality_flags(),
    )
    rows = games.orderBy("game_date").toArrow().to_pydict()
    assert rows["rest_days"] == [7, 1, 3, 15]
    assert rows["rest_days_capped"] == [7, 1, 3, 7]
    assert rows["back_to_back"] == [0, 1, 0, 0]
    assert rows["extreme_rest"] == [0, 0, 0, 1]
    assert rows["include_in_training"] == [1, 0, 1, 0]


def test_season_progress_can_be_scaled_on_earlier_games_alone(spark):
    logs = make_logs_df(spark, days=[0, 10, 20])
    bounds = calendar.compute_day_bounds(
        logs.filter(logs.game_date <= date_from_offset(10))
    )
    assert column(
        calendar.add_calendar_features(logs, bounds), "days_norm", "game_date"
    ) == [0, 1, 2]


def test_shots_outside_the_named_zones_count_only_for_distance(spark):
    profile = shots.build_game_profiles(
        make_typed_df(spark, SHOTS, [shot(0, "Backcourt", distance=60)])
    )
    row = profile.first().asDict()
    assert (row["other_fga"], row["total_fga"], row.pop("avg_shot_distance")) == (
        1,
        0,
        60,
    )
    assert all(row.get(measure, 0) == 0 for measure in shots.PROFILE_METRICS)


def test_games_without_a_chart_and_charts_without_a_game(spark):
    charts = [
        shot(-9, "Restricted Area"),
        shot(0, "Mid-Range", made=0),
        shot(4, "Mid-Range"),
    ]
    features = table.build_features(
        make_logs_df(spark), make_typed_df(spark, SHOTS, charts)
    )
    rows = {row.game_id: row for row in features.collect()}
    assert sorted(rows) == ["g3", "g4", "g5", "g6"]
    assert all(rows["g3"][name] == 0 for name in table.FEATURE_GROUPS["shot_location"])
    assert rows["g4"].restricted_area_fga_pct_last_5 == 50
    assert rows["g4"].shot_quality_score_last_5 == pytest.approx((130 + 80) / 2)


def test_no_feature_depends_on_the_game_itself_or_later_ones(spark):
    def features_of_fifth_game(later_figure, later_zone):
        counts = [*POINTS[:4], *[later_figure] * 3]
        figures = {name: counts for name in player.ROLLING_WINDOWS}
        charts = [
            shot(game, "Mid-Range" if game < 4 else later_zone) for game in range(7)
        ]
        built = table.build_features(
            make_logs_df(spark, **figures), make_typed_df(spark, SHOTS, charts)
        )
        return built.filter("game_id = 'g4'").selectExpr(*table.FEATURES).first()

    assert features_of_fifth_game(1, "Mid-Range") == features_of_fifth_game(
        40, "Left Corner 3"
    )


def test_a_coming_game_gets_the_features_it_will_have_once_played(spark):
    figures = dict.fromkeys(player.ROLLING_WINDOWS, POINTS)
    logs = make_logs_df(spark, matchup=["AAA vs. BBB"] * 7, **figures)
    charts = make_typed_df(
        spark, SHOTS, [shot(n, "Mid-Range", n % 2, distance=n) for n in range(7)]
    )
    earlier_logs = logs.filter("game_id < 'g6'")
    earlier_charts = charts.filter("game_id < 'g6'")
    coming = logs.filter("game_id = 'g6'").selectExpr(
        *player.DATED_GAME_KEY, "season_id", "1 is_home"
    )
    bounds = calendar.compute_day_bounds(earlier_logs)
    before = table.build_upcoming_features(earlier_logs, earlier_charts, coming, bounds)
    after = table.build_features(logs, charts, bounds)
    assert_same_rows(
        *(df.selectExpr(*table.FEATURES) for df in (before, after.filter("pts = 30")))
    )


def test_a_coming_game_sees_no_chart_of_its_own_day_and_no_other_player(spark):
    logs = make_logs_df(spark, days=[0, 1], player_id=[1, 2])
    charts = make_typed_df(
        spark, SHOTS, [shot(n, "Mid-Range", distance=n) for n in (0, 2, 5, 6)]
    )
    coming = make_logs_df(spark, days=[5], game_id=["z"]).selectExpr(
        "*", "0 AS is_home"
    )
    (row,) = table.build_upcoming_features(
        logs, charts, coming, calendar.DayBounds(0, 100)
    ).collect()
    assert (row.player_id, row.season_game_num, row.avg_shot_distance_last_5) == (
        1,
        2,
        1,
    )


def test_layout():
    sizes = {group: len(names) for group, names in table.FEATURE_GROUPS.items()}
    assert list(sizes.values()) == [27, 10, 5, 3, 7, 9, 20]
    assert len(set(table.COLUMNS)) == 94


def physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_a_feature_group_shuffles_once_and_reads_only_its_columns(
    spark, data_dir, capsys
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(queries.player_role_features(spark, data_dir), capsys)
    assert plan.count("Exchange ") == 1
    assert (
        "struct<player_id:bigint,game_id:string,game_date:string,minutes:double>"
        in plan
    )


def test_the_wide_features_are_never_shuffled_or_sent_to_python(
    spark, data_dir, capsys
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(queries.build_features(spark, data_dir), capsys)
    # Logs by player; shots by game, and their profiles by player.
    assert plan.count("Exchange hashpartitioning") == 3
    assert not any(node in plan for node in ("Python", "Cartesian", "NestedLoop"))


def test_the_manifest_lists_the_columns(spark, tmp_path):
    jobs.write_features(
        make_logs_df(spark), make_typed_df(spark, SHOTS, []), str(tmp_path)
    )
    (part,) = tmp_path.glob("feature_manifest/*.json")
    manifest = json.loads(part.read_text())
    assert datetime.now(UTC) - datetime.fromisoformat(
        manifest["created_at"]
    ) < timedelta(hours=1)
    assert manifest["features"]["names"] == list(table.FEATURES)
    assert sum(manifest["features"]["group_sizes"].values()) == 81
    assert manifest["other_columns"]["targets"] == ["pts", "reb", "ast"]
    assert manifest["dataset"]["first_date"] == "2024-01-04"
    assert manifest["quality"]["games_without_shots"] == 4


def test_splits_follow_the_given_dates_and_may_be_empty(spark, tmp_path):
    games = extend(
        make_logs_df(spark), {"include_in_training": "IF(game_id = 'g0', 0, 1)"}
    )
    summary = jobs.write_training_splits(
        games, str(tmp_path), SplitDates(date_from_offset(5), date_from_offset(5))
    )
    assert [(row.split, row.n_rows, row.first_date) for row in summary.collect()] == [
        ("train", 4, date_from_offset(1)),
        ("val", 0, None),
        ("test", 2, date_from_offset(5)),
    ]
    assert spark.read.parquet(f"{tmp_path}/split=test").count() == 2
