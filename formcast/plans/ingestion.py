"""Ingest cached API responses and landed extracts into typed tables, and track pending requests."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from formcast.functions.literals import literal, is_in
from formcast.operators.frames import extend
from formcast.plans.collection import LOG_FIGURES
from formcast.session import persisted
from formcast.sources import responses, tables
from formcast.sources.outputs import write_table
from formcast.sources.responses import REQUEST_KEY, METADATA_COLUMNS
from formcast.sources.schemas import GAME_LOGS, SHOTS, Table

_IS_MALFORMED = f"{tables.BAD_RECORD_COLUMN} IS NOT NULL"


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint, the raw table that its responses map to, and the columns to extract."""

    name: str
    table: Table
    columns: Sequence[str]


GAME_LOG = Endpoint(
    "game_log",
    GAME_LOGS,
    ("season_id", "game_id", "game_date", "matchup", *LOG_FIGURES),
)
SHOT_CHART = Endpoint(
    "shot_chart",
    SHOTS,
    (
        *("game_id", "game_event_id", "game_date", "team_name"),
        *("period", "minutes_remaining", "seconds_remaining", "event_type"),
        *("shot_zone_basic", "shot_zone_area", "shot_zone_range"),
        *("shot_distance", "loc_x", "loc_y", "shot_attempted_flag", "shot_made_flag"),
    ),
)


def ingest_responses(
    cached: DataFrame, endpoint: Endpoint, output_dir: str
) -> DataFrame:
    """Write the rows from the latest valid response to each request, partitioned by season.

    Failed or malformed responses and rows without a game ID go to a quarantine table with their
    ``reason`` and ``content``. They never fail the job or supersede an earlier valid response.
    """
    classified = responses.classify_responses(
        cached.filter(f"endpoint = {literal(endpoint.name)}")
    )
    rows = responses.extract_rows(classified, endpoint.table, endpoint.columns)
    return _write_with_quarantine(
        rows, endpoint.table, METADATA_COLUMNS, output_dir, partition_by="season"
    )


def ingest_extracts(
    spark: SparkSession,
    folder: str,
    table: Table,
    file_format: str,
    output_dir: str,
    seasons: Sequence[str] = (),
    season_type: str | None = None,
) -> DataFrame:
    """Ingest the CSV or JSON Lines extracts under ``folder`` into one typed table.

    Records that do not match the schema go to a quarantine table with their source file name.
    The optional ``seasons`` and ``season_type`` filters apply only if the table has those columns.
    """
    records = tables.load_extracts(spark, folder, table, file_format)
    if seasons and "season" in table.columns:
        records = records.filter(
            f"{is_in('season', seasons)} OR {_IS_MALFORMED} AND season IS NULL"
        )
    if season_type and "season_type" in table.columns:
        records = records.filter(
            f"season_type = {literal(season_type)} OR {_IS_MALFORMED}"
        )
    records = extend(records, {"reason": f"IF({_IS_MALFORMED}, 'malformed', NULL)"})
    records = records.withColumnRenamed(tables.BAD_RECORD_COLUMN, "content")
    return _write_with_quarantine(
        records, table, [tables.SOURCE_FILE_COLUMN], output_dir
    )


def _write_with_quarantine(
    df: DataFrame,
    table: Table,
    lineage_columns: Sequence[str],
    output_dir: str,
    partition_by: str | None = None,
) -> DataFrame:
    """Quarantine rows that have a rejection ``reason`` and write the rest to the output table."""
    with persisted(df):
        rejected = df.filter("reason IS NOT NULL").select(
            *lineage_columns, "reason", "content"
        )
        write_table(rejected, f"{output_dir}/quarantine/{table.name}")
        accepted = df.filter("reason IS NULL").drop("reason", "content")
        return write_table(accepted, table.path(output_dir), partition_by)


def write_progress(cached: DataFrame, output_dir: str) -> DataFrame:
    """Write the status of every request, plus the list of pending requests for the next run."""
    progress = write_table(
        responses.request_progress(responses.classify_responses(cached)),
        f"{output_dir}/progress",
    )
    write_table(
        progress.filter("pending").select(*REQUEST_KEY),
        f"{output_dir}/pending_requests",
    )
    return progress
