"""Test that upcoming-game features from pruned history match full-history ones on synthetic data."""

import pytest

from formcast.features import table
from formcast.features.calendar import DayBounds
from formcast.features.player import DATED_GAME_KEY, ROLLING_WINDOWS
from formcast.session import session_settings
from tests.helpers import FORCE_SKEW_SPLIT_CONF, assert_same_rows


@pytest.mark.parametrize(
    "settings", [{}, FORCE_SKEW_SPLIT_CONF], ids=["whole", "split_over_tasks"]
)
def test_processes_only_recent_games_and_current_season(spark, monkeypatch, settings):
    # Three players have 300 prior games each, of which 0, 4 and 40 are in the upcoming game's season.
    games = spark.range(0, 903, numPartitions=2).selectExpr(
        *(
            "id",
            "id % 3 AS player_id",
            "'any' AS player_name",
            "'AAA vs. BBB' AS matchup",
        ),
        *(
            "string(id DIV 3) AS game_id",
            "date_add(DATE '2023-01-01', int(id DIV 6)) AS game_date",
        ),
        "IF(id DIV 3 >= 300 - array(0, 4, 40)[int(id % 3)], '22023', '22022') AS season_id",
    )
    stat_exprs = (
        f"nullif(id * id % {7 + n}, 1) AS {name}"
        for n, name in enumerate(ROLLING_WINDOWS)
    )
    logs = games.selectExpr("*", *stat_exprs, "explode(sequence(1, 3)) AS copy")
    shots = games.filter("id % 7 != 0").selectExpr(
        *(
            *DATED_GAME_KEY,
            "IF(id % 5 = 0, 'Mid-Range', 'Restricted Area') AS shot_zone_basic",
        ),
        *(
            "1 AS shot_attempted_flag",
            "id % 2 AS shot_made_flag",
            "id % 23 AS shot_distance",
        ),
    )
    bounds = DayBounds(0, 100)
    input_counts = []
    original_paired_history = table.paired_history
    profiles = table.shots.build_game_profiles(shots)
    full_history_df = table._build_all_game_features(
        logs, profiles, table._approximate_profile_keys(shots), bounds
    )

    def spy_paired_history(main, side, *args, **kwargs):
        input_counts.extend(
            spec.rows.select(*DATED_GAME_KEY).distinct().count()
            for spec in (main, side)
        )
        return original_paired_history(main, side, *args, **kwargs)

    monkeypatch.setattr(table, "paired_history", spy_paired_history)
    upcoming_df = games.filter("game_id = '300'").selectExpr(
        *DATED_GAME_KEY, "season_id", "1 AS is_home"
    )
    columns = [*DATED_GAME_KEY, *table.FEATURES]
    with session_settings(spark, settings):
        actual = (
            table.build_upcoming_features(logs, shots, upcoming_df, bounds)
            .select(columns)
            .toArrow()
        )
    assert input_counts == [15 + 15 + 40 + 3, 3 * 10 + 3]
    assert_same_rows(actual, full_history_df.filter("game_id = '300'").select(columns))
