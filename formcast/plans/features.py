"""Write the feature table, its manifest, and the train/validation/test splits."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from formcast.features import table as layout
from formcast.features.player import TRAINING_FILTER
from formcast.functions.literals import array, literal
from formcast.functions.numbers import percent
from formcast.models.data import YEAR_COLUMN, ModelData
from formcast.operators.frames import aggregate, extend, from_records, project
from formcast.operators.splits import summarize_splits, with_split
from formcast.session import limit_codegen_method_size
from formcast.settings import DEFAULT_SPLITS, TARGETS, SplitDates
from formcast.sources import files
from formcast.sources.outputs import write_json, write_table

MANIFEST_SCHEMA = """
    created_at string,
    dataset struct<
        total_games: bigint, total_players: bigint, first_date: date, last_date: date>,
    features struct<total: int, names: array<string>, group_sizes: map<string, int>>,
    other_columns struct<tracking: array<string>, flags: array<string>, targets: array<string>>,
    quality struct<
        extreme_rest_games: bigint, low_minute_games: bigint, clean_training_games: bigint,
        games_without_shots: bigint>"""

_QUALITY_COUNTS = {
    "extreme_rest_games": "extreme_rest = 1",
    "low_minute_games": "low_minutes = 1",
    "clean_training_games": TRAINING_FILTER,
    "games_without_shots": "NOT has_shots",
}


def table_path(folder: str) -> str:
    return f"{folder}/features"


def manifest_path(folder: str) -> str:
    return f"{folder}/feature_manifest"


def write_features(logs: DataFrame, shots: DataFrame, folder: str) -> DataFrame:
    """Build and write the feature table, then write its manifest."""
    features = write_by_year(layout.build_features(logs, shots), table_path(folder))
    write_manifest(features, folder)
    return features


def write_by_year(features: DataFrame, path: str) -> DataFrame:
    """Write features partitioned by ``YEAR_COLUMN``, so split reads can prune partitions."""
    with_year = extend(features, {YEAR_COLUMN: "string(year(game_date))"})
    with limit_codegen_method_size(with_year.sparkSession):
        written = write_table(with_year, path, YEAR_COLUMN)
    # An empty partitioned write creates no files, so write unpartitioned to preserve the schema.
    return (
        written
        if files.list_dir(with_year.sparkSession, path)
        else write_table(with_year, path)
    )


def write_manifest(features: DataFrame, folder: str) -> None:
    """Write a nested JSON manifest: creation time, table size, columns and quality flag counts."""

    def array_expr(columns: tuple[str, ...]) -> str:
        return array(map(literal, columns))

    def struct_expr(**fields: str) -> str:
        return f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"

    sizes = (
        f"{literal(name)}, {len(group)}"
        for name, group in layout.FEATURE_GROUPS.items()
    )
    manifest = {
        "created_at": literal(files.timestamp()),
        "dataset": struct_expr(
            total_games="count(*)",
            total_players="count(DISTINCT player_id)",
            first_date="min(game_date)",
            last_date="max(game_date)",
        ),
        "features": struct_expr(
            total=literal(len(layout.FEATURES)),
            names=array_expr(layout.FEATURES),
            group_sizes=f"map({', '.join(sizes)})",
        ),
        "other_columns": struct_expr(
            tracking=array_expr(layout.TRACKING_COLUMNS),
            flags=array_expr(layout.FLAG_COLUMNS),
            targets=array_expr(TARGETS),
        ),
        "quality": struct_expr(
            **{name: f"count_if({cond})" for name, cond in _QUALITY_COUNTS.items()}
        ),
    }
    write_json(aggregate(features, [], manifest), manifest_path(folder))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).json(
        manifest_path(folder), mode="FAILFAST"
    )


def summarize_manifest(manifest: DataFrame) -> DataFrame:
    """Flatten the manifest's statistics into one row and add quality flag percentages."""
    pct_exprs = {
        f"{flag}_pct": percent(f"quality.{flag}_games", "dataset.total_games")
        for flag in ("extreme_rest", "low_minute", "clean_training")
    }
    return project(
        manifest,
        ["dataset.*", "features.total AS total_features", "quality.*"],
        pct_exprs,
    )


def read_model_data(
    spark: SparkSession, folder: str, dates: SplitDates = DEFAULT_SPLITS
) -> ModelData:
    """Read the feature table along with the ordered feature names from its manifest."""
    (feature_names,) = read_manifest(spark, folder).select("features.names").first()
    return ModelData(spark.read.parquet(table_path(folder)), feature_names, dates)


def write_training_splits(
    features: DataFrame, path: str, dates: SplitDates = DEFAULT_SPLITS
) -> DataFrame:
    """Write the games that pass ``TRAINING_FILTER``, partitioned by split, and return a summary.

    Raises:
        RuntimeError: If the splits overlap in time, or their total row count differs from the
            filtered input's.
    """
    observation = Observation()
    eligible = features.filter(TRAINING_FILTER).observe(
        observation, count("*").alias("n")
    )
    written = write_table(
        with_split(eligible, "game_date", dates), path, partition_by="split"
    )
    summary = summarize_splits(written, "player_id", "game_date")
    summary = summary.withColumnRenamed("n_entities", "n_players")
    splits = [row.asDict() for row in summary.collect()]
    if not all(split["chronological"] for split in splits):
        raise RuntimeError(f"the sets in {path} overlap in time: {splits}")
    if (n_written := sum(split["n_rows"] for split in splits)) != (
        n_expected := observation.get["n"]
    ):
        raise RuntimeError(
            f"the sets in {path} hold {n_written} games instead of {n_expected}"
        )
    return from_records(features.sparkSession, splits, summary.schema.toDDL())
