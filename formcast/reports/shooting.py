"""Shot location and efficiency reports. Zone names are not normalized, so typos stay visible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from formcast.functions.literals import literal
from formcast.functions.numbers import percent, rounded_sort_key
from formcast.models.clustering import assign_clusters
from formcast.operators import distributions
from formcast.operators.frames import (
    aggregate,
    broadcast_if_bounded,
    extend,
    project,
    to_long,
)
from formcast.operators.ranking import top_k_rows
from formcast.session import checkpoint

# Zones that distinguish shooting archetypes, keyed by the short name used in column names.
ARCHETYPE_ZONES = {
    "restricted": "Restricted Area",
    "midrange": "Mid-Range",
    "above_break": "Above the Break 3",
}
ZONE_SHARE_COLUMNS = tuple(f"{name}_pct" for name in ARCHETYPE_ZONES)
CENTROID_COLUMNS = tuple(f"centre_{name}" for name in ARCHETYPE_ZONES)
EXAMPLES_PER_ARCHETYPE = 3

# Sketch sizes: about 1% relative error for distinct counts and 0.2% rank error for quantiles.
HLL_PRECISION = 14
KLL_SIZE = 2000


def zone_efficiency(shots: DataFrame) -> DataFrame:
    """Compute shot count, shot share and field goal percentage (FG%) per zone, ranked by FG%."""
    outcome_aggs = {
        "attempts": "count(shot_made_flag)",
        "makes": "coalesce(sum(shot_made_flag), 0)",
    }
    zone_counts = distributions.value_counts(shots, "shot_zone_basic", outcome_aggs)
    return extend(
        zone_counts.selectExpr(
            "shot_zone_basic AS zone", "n AS n_shots", "share_pct", *outcome_aggs
        ),
        {"fg_pct": percent("makes", "attempts")},
        {"rank": "row_number() OVER (ORDER BY fg_pct DESC NULLS LAST, zone)"},
    )


def distance_efficiency(shots: DataFrame, min_attempts: int = 100) -> DataFrame:
    """Compute the field goal rate for each distance with at least ``min_attempts`` attempts."""
    return aggregate(
        shots.filter("shot_distance IS NOT NULL AND shot_made_flag IS NOT NULL"),
        ["shot_distance"],
        {
            "attempts": "count(*)",
            "makes": "sum(shot_made_flag)",
            "fg_rate": "avg(shot_made_flag)",
        },
    ).filter(f"attempts >= {min_attempts}")


def shot_density_grid(
    shots: DataFrame, size: int = 30, min_count: int = 100
) -> DataFrame:
    """Return the dense cells of two 2D histograms: distance by outcome, and court location."""
    grids = {
        "distance_made": {"x": "shot_distance", "y": "shot_made_flag"},
        "court": {"x": "loc_x", "y": "loc_y"},
    }
    return distributions.density_grid(
        to_long(shots, [], "grid", grids), ["grid"], size, min_count
    )


def zone_share_by_season(shots: DataFrame) -> DataFrame:
    """Compute each zone's share of shots per season, filling missing combinations with 0."""
    zoned_shots = shots.filter("shot_zone_basic IS NOT NULL").withColumnRenamed(
        "shot_zone_basic", "zone"
    )
    counts = checkpoint(aggregate(zoned_shots, ["season", "zone"], {"n": "count(*)"}))
    season_map_expr = "map_from_entries(collect_list(struct(season, n)))"
    season_totals = (
        aggregate(counts, ["season"], {"n": "sum(n)"})
        .agg(expr(season_map_expr))
        .scalar()
    )
    zone_seasons = (
        aggregate(counts, ["zone"], {"zone_shots": season_map_expr})
        .withColumn("all_shots", season_totals)
        .selectExpr(
            "zone", "zone_shots", "explode(all_shots) AS (season, season_shots)"
        )
    )
    shot_count = "coalesce(try_element_at(zone_shots, season), 0)"
    return project(
        zone_seasons,
        ["season", "zone"],
        {"n_shots": shot_count, "share_pct": percent(shot_count, "season_shots")},
    )


def add_player_names(players: DataFrame, logs: DataFrame) -> DataFrame:
    """Join ``player_name`` onto per-player rows, using the first logged name in code-point order."""
    names = aggregate(logs, ["player_id"], {"player_name": "min(player_name)"})
    other_columns = [name for name in players.columns if name != "player_id"]
    return players.join(names, "player_id", "left").select(
        "player_id", "player_name", *other_columns
    )


def player_zone_profile(shots: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute each player's percentage of shots from each zone in ``ARCHETYPE_ZONES``."""
    share_aggs = {
        share_column: percent(
            f"count_if(shot_zone_basic = {literal(zone)})", "count(*)"
        )
        for share_column, zone in zip(
            ZONE_SHARE_COLUMNS, ARCHETYPE_ZONES.values(), strict=True
        )
    }
    zoned_shots = shots.filter("shot_zone_basic IS NOT NULL")
    return add_player_names(
        aggregate(zoned_shots, ["player_id"], {"n_shots": "count(*)", **share_aggs}),
        logs,
    )


def shot_archetypes(shots: DataFrame, logs: DataFrame, k: int = 3) -> DataFrame:
    """Assign players to k-means shooting archetypes, with cluster size, centroid and example flag.

    Clusters are numbered from 0 in descending order of restricted-area shot share.
    """
    players = assign_clusters(
        player_zone_profile(shots, logs), "player_id", ZONE_SHARE_COLUMNS, k
    )
    centroid_aggs = {
        c: f"avg({share})"
        for c, share in zip(CENTROID_COLUMNS, ZONE_SHARE_COLUMNS, strict=True)
    }
    clusters = top_k_rows(
        aggregate(players, ["cluster"], {"cluster_size": "count(*)", **centroid_aggs}),
        ", ".join(f"{rounded_sort_key(column)} DESC" for column in centroid_aggs),
        k,
    )
    example_cutoffs = aggregate(
        top_k_rows(players, "player_id", EXAMPLES_PER_ARCHETYPE, ["cluster"]),
        ["cluster"],
        {"last_example": "max(player_id)"},
    )
    return (
        players.join(broadcast_if_bounded(clusters, k), "cluster")
        .join(broadcast_if_bounded(example_cutoffs, k), "cluster")
        .selectExpr(
            *("player_id", "player_name", *ZONE_SHARE_COLUMNS),
            *("rank - 1 AS cluster_id", "cluster_size", *centroid_aggs),
            "player_id <= last_example AS is_example",
        )
    )


def archetype_profiles(archetypes: DataFrame) -> DataFrame:
    """Return one row per ``shot_archetypes`` cluster, with example player names concatenated."""
    ordered_names = (
        "sort_array(collect_list(struct(player_id, player_name))).player_name"
    )
    return aggregate(
        archetypes.filter("is_example"),
        ["cluster_id", "cluster_size", *CENTROID_COLUMNS],
        {"examples": f"array_join({ordered_names}, '; ')"},
    )


def approx_shot_overview(shots: DataFrame) -> DataFrame:
    """Count rows and estimate distinct counts and distance quartiles, per season and overall.

    A single pass builds small mergeable sketches per season, which are merged for the overall row.
    """
    distinct_keys = {
        "n_players": "player_id",
        "n_games": "xxhash64(game_id)",
        "n_player_games": "xxhash64(player_id, game_id)",
    }
    season_sketches = aggregate(
        shots,
        ["season"],
        {
            "n_rows": "count(*)",
            **{
                name: f"hll_sketch_agg({key}, {HLL_PRECISION})"
                for name, key in distinct_keys.items()
            },
            "distances": f"kll_sketch_agg_bigint(shot_distance, {KLL_SIZE})",
        },
    )
    merge_aggs = {
        "n_rows": "coalesce(sum(n_rows), 0)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in distinct_keys
        },
        "distances": f"kll_merge_agg_bigint(distances, {KLL_SIZE})",
    }
    per_season = aggregate(
        season_sketches, ["season"], {"is_total": "false", **merge_aggs}
    )
    overall = aggregate(
        season_sketches, [], {"season": "'all'", "is_total": "true", **merge_aggs}
    )
    quartiles = {
        f"distance_{name}": "IF(kll_sketch_get_n_bigint(distances) = 0, NULL, "
        f"double(kll_sketch_get_quantile_bigint(distances, {literal(p)})))"
        for name, p in distributions.QUARTILES.items()
    }
    return project(
        per_season.union(overall),
        ["season", "is_total", "n_rows", *distinct_keys],
        quartiles,
    )
