"""Command-line interface: ``python -m formcast COMMAND --data FOLDER --output FOLDER``.

``--data`` contains the raw tables. All commands share the ``raw``, ``processed``, ``models`` and
``results`` directories under ``--output``, so each can read the output of earlier commands.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

import formcast
from formcast.models.boosting import MODEL_FAMILIES
from formcast.plans import (
    ageing,
    collection,
    explanations,
    exploration,
    forecasts,
    ingestion,
    refresh,
    stages,
    trees,
    uncertainty,
)
from formcast.plans.linear import reduced_features
from formcast.plans.publishing import Training, fits_folder, load_release
from formcast.plans.stages import Folders, Run
from formcast.queries.catalog import QUERIES
from formcast.session import create_session
from formcast.settings import (
    DEFAULT_COHORT,
    DEFAULT_SPLITS,
    TARGETS,
    CohortRule,
    SplitDates,
)
from formcast.sources import schemas
from formcast.sources.outputs import write_table
from formcast.sources.tables import load, load_stream
from formcast.streaming import logs as log_streams
from formcast.streaming import shots as shot_streams

Command = Callable[[Run, argparse.Namespace], DataFrame]

DIRECTORY_OPTIONS = ("raw", "processed", "models", "results")
EXTRACT_TABLES = {
    t.name: t for t in (schemas.LEAGUE_LOG, schemas.GAME_LOGS, schemas.SHOTS)
}
STREAMS = (
    "log_upserts",
    "player_form",
    "game_zone_totals",
    "daily_shot_checks",
    "orphan_shots",
)


def _load_table(run: Run, table: schemas.Table) -> DataFrame:
    return load(run.spark, run.data_dir, table)


def _current_logs_path(run: Run) -> str:
    return f"{run.folders.raw}/current_logs"


def _load_collected_logs(run: Run) -> DataFrame:
    return load(run.spark, run.folders.raw, collection.COLLECTED_LOGS)


def _run(run: Run, options: argparse.Namespace) -> DataFrame:
    """Run all incomplete stages from collection to evaluation, or a single named stage."""
    return stages.run_stages(run, options.stage)


def _step(run: Run, options: argparse.Namespace) -> DataFrame:
    """Run a single stage on its existing inputs, without tracking progress."""
    return stages.STAGES[options.stage](run)


def _validate(run: Run, options: argparse.Namespace) -> DataFrame:
    """Validate the raw game logs and shots."""
    return collection.store_validation(
        run.spark, run.data_dir, f"{run.folders.results}/raw_validation", run.cohort
    )


def _explore(run: Run, options: argparse.Namespace) -> DataFrame:
    """Write the exploratory data analysis reports."""
    return exploration.explore_raw_data(
        run.spark, run.data_dir, f"{run.folders.results}/reports"
    )


def _ingest(run: Run, options: argparse.Namespace) -> DataFrame:
    """Parse cached API responses into typed tables and list the pending requests."""
    responses = _load_table(run, schemas.API_RESPONSES)
    output_dir = f"{run.folders.raw}/ingested"
    for endpoint in (ingestion.GAME_LOG, ingestion.SHOT_CHART):
        ingestion.ingest_responses(responses, endpoint, output_dir)
    return ingestion.write_progress(responses, output_dir).filter("pending")


def _ingest_files(run: Run, options: argparse.Namespace) -> DataFrame:
    """Combine the CSV or JSON Lines extracts in the data directory into one typed table."""
    table = EXTRACT_TABLES[options.table]
    output_dir = f"{run.folders.raw}/extracted"
    return ingestion.ingest_extracts(
        run.spark,
        run.data_dir,
        table,
        options.format,
        output_dir,
        seasons=run.cohort.seasons,
        season_type=options.season_type,
    )


def _refresh(run: Run, options: argparse.Namespace) -> DataFrame:
    """Upsert the daily updates into the stored game logs and refresh the rolling averages."""
    logs = _load_table(run, schemas.GAME_LOGS)
    updates = _load_table(run, schemas.LOG_UPDATES)
    refresh.upsert_game_logs(logs, updates, _current_logs_path(run))
    return refresh.refresh_rolling_features(logs, updates, run.folders.processed)


def _forecast(run: Run, options: argparse.Namespace) -> DataFrame:
    """Forecast every active player's next game from the most recently refreshed game logs."""
    log_table = refresh.log_table(run.spark, _current_logs_path(run))
    logs = (
        log_table.read() if log_table.exists() else _load_table(run, schemas.GAME_LOGS)
    )
    schedule = _load_table(run, schemas.GAME_SCHEDULE)
    path = f"{run.folders.results}/next_games"
    if options.baseline:
        return forecasts.store_baseline_forecasts(logs, schedule, path)
    models = load_release(run.spark, run.folders.models).models
    shots = _load_table(run, schemas.SHOTS)
    training_logs = _load_collected_logs(run)
    return forecasts.store_model_forecasts(
        logs, shots, schedule, models, path, training_logs
    )


def _daily(run: Run, options: argparse.Namespace) -> DataFrame:
    """Upsert the daily updates and forecast the next games with the published models."""
    paths = (
        run.folders.models,
        _current_logs_path(run),
        f"{run.folders.results}/daily_forecasts",
    )
    return forecasts.refresh_and_forecast(
        run.spark, run.data_dir, *paths, _load_collected_logs(run)
    )


def _tune(run: Run, options: argparse.Namespace) -> DataFrame:
    """Tune boosted trees for the given target and family (default: all). Resumes if interrupted."""
    grids = {
        (target, family.name): family.grids[target]
        for target in TARGETS
        for family in run.training.families
        if options.target in (None, target) and options.family in (None, family.name)
    }
    data = run.model_data()
    models_dir = run.folders.models
    features = reduced_features(run.spark, run.folders.processed) or data.features
    return trees.tune(
        data, features, grids, f"{models_dir}/tuned", fits_folder(models_dir)
    ).trials


def _ensemble(run: Run, options: argparse.Namespace) -> DataFrame:
    """Forecast the test set with a seed ensemble of boosted models and report their spread."""
    data = run.model_data()
    models_dir = run.folders.models
    features = reduced_features(run.spark, run.folders.processed) or data.features
    sampled_family, _ = run.training.families
    return uncertainty.train_seed_ensemble(
        data,
        features,
        f"{models_dir}/ensemble",
        sampled_family,
        options.members,
        fits_folder(models_dir),
    )


def _intervals(run: Run, options: argparse.Namespace) -> DataFrame:
    """Compute prediction intervals for the published models and measure their coverage."""
    paths = (run.folders.models, f"{run.folders.results}/evaluation")
    intervals = uncertainty.forecast_intervals(run.model_data(), *paths, options.level)
    return uncertainty.interval_coverage(intervals)


def _explain(run: Run, options: argparse.Namespace) -> DataFrame:
    """Compute feature contributions to the published models' test forecasts and rank features."""
    paths = (run.folders.models, f"{run.folders.results}/evaluation")
    contributions = explanations.explain_forecasts(run.model_data(), *paths)
    return explanations.feature_reliance(contributions).orderBy("rank", "target")


def _drift(run: Run, options: argparse.Namespace) -> DataFrame:
    """Measure each feature's drift from the training set, sorted by descending PSI."""
    path = f"{run.folders.results}/feature_drift"
    drift = ageing.write_feature_drift(run.model_data(), path, options.split)
    return drift.orderBy("psi", ascending=False)


def _recency(run: Run, options: argparse.Namespace) -> DataFrame:
    """Compare recency-weighted ridge models and save the best one for each target."""
    output_dir = f"{run.folders.models}/recency"
    return ageing.compare_recency_weights(
        run.model_data(), output_dir, options.half_lives
    )


def _stream(run: Run, options: argparse.Namespace) -> DataFrame:
    """Run a streaming query that updates a table from new files in the raw table directories."""

    def read_stream(table: schemas.Table) -> DataFrame:
        return load_stream(run.spark, run.data_dir, table, options.max_files)

    output_dir = f"{options.output}/streams/{options.name}"
    match options.name:
        case "log_upserts":
            logs = _load_table(run, schemas.GAME_LOGS)
            job = log_streams.log_upserts(
                logs, read_stream(schemas.LOG_UPDATES), output_dir
            )
        case "player_form":
            job = log_streams.player_form(read_stream(schemas.GAME_LOGS), output_dir)
        case "game_zone_totals":
            job = shot_streams.game_zone_totals(read_stream(schemas.SHOTS), output_dir)
        case "daily_shot_checks":
            job = shot_streams.daily_shot_checks(read_stream(schemas.SHOTS), output_dir)
        case _:
            shots = read_stream(schemas.SHOTS)
            logs = read_stream(schemas.GAME_LOGS)
            job = shot_streams.orphan_shots(shots, logs, output_dir)
    job.start(options.every).awaitTermination()
    return job.table.read()


def _query(run: Run, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query and write its result."""
    result = QUERIES[options.name](run.spark, run.data_dir)
    return write_table(result, f"{run.folders.results}/queries/{options.name}")


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--data", required=True, help="folder of the raw Parquet tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder for everything that is stored"
    )
    for name in DIRECTORY_OPTIONS:
        parser.add_argument(
            f"--{name}", help=f"use this folder in place of OUTPUT/{name}"
        )
    parser.add_argument(
        "--seasons", nargs="+", default=DEFAULT_COHORT.seasons, metavar="YYYY-YY"
    )
    parser.add_argument("--cohort-size", type=int, default=DEFAULT_COHORT.size)
    parser.add_argument(
        "--train-end", type=date.fromisoformat, default=DEFAULT_SPLITS.train_end
    )
    parser.add_argument(
        "--val-end", type=date.fromisoformat, default=DEFAULT_SPLITS.val_end
    )
    parser.add_argument(
        "--tune", action="store_true", help="search the tree grids when training"
    )
    parser.add_argument("--select-on", choices=("test", "val"), default="test")
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="formcast", description=formcast.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    common_parser = _build_common_parser()

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("run", _run).add_argument("--stage", choices=stages.STAGES)
    add_command("step", _step).add_argument("stage", choices=stages.STAGES)
    add_command("validate", _validate)
    add_command("explore", _explore)
    add_command("ingest", _ingest)
    ingest_files = add_command("ingest-files", _ingest_files)
    ingest_files.add_argument("table", choices=EXTRACT_TABLES)
    ingest_files.add_argument("format", choices=("csv", "json"))
    ingest_files.add_argument("--season-type", help="keep only, say, 'Regular Season'")
    add_command("refresh", _refresh)
    add_command("daily", _daily)
    forecast = add_command("forecast", _forecast)
    forecast.add_argument(
        "--baseline", action="store_true", help="use the five-game means"
    )
    tune = add_command("tune", _tune)
    tune.add_argument("target", nargs="?", choices=TARGETS)
    tune.add_argument(
        "family", nargs="?", choices=[family.name for family in MODEL_FAMILIES]
    )
    add_command("ensemble", _ensemble).add_argument(
        "--members", type=int, default=uncertainty.MEMBERS
    )
    add_command("intervals", _intervals).add_argument(
        "--level", type=float, default=0.95
    )
    add_command("explain", _explain)
    add_command("drift", _drift).add_argument(
        "--split", choices=("val", "test"), default="test"
    )
    recency = add_command("recency", _recency)
    recency.add_argument(
        "--half-lives", nargs="+", type=float, default=ageing.HALF_LIVES_MONTHS
    )
    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument("--max-files", type=int, help="most files to read in one batch")
    add_command("query", _query).add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME"
    )
    return parser


def build_run_context(spark: SparkSession, options: argparse.Namespace) -> Run:
    """Build the run's directories and settings from the command-line options."""
    dir_overrides = {
        name: getattr(options, name)
        for name in DIRECTORY_OPTIONS
        if getattr(options, name)
    }
    return Run(
        spark,
        options.data,
        replace(Folders.under(options.output), **dir_overrides),
        CohortRule(tuple(options.seasons), options.cohort_size),
        SplitDates(options.train_end, options.val_end),
        Training(tune=options.tune, select_on=options.select_on),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(formcast.__name__).setLevel(logging.INFO)
    options.command(build_run_context(create_session(), options), options).show(
        truncate=False
    )
