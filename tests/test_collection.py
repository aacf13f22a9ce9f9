"""Tests for raw data collection, ingestion and validation. All malformed input is synthetic."""

import json
from datetime import date, datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest

from formcast.plans import ingestion
from formcast.reports import validation
from formcast.sources import responses
from formcast.sources.schemas import API_RESPONSES, GAME_LOGS, LEAGUE_LOG
from tests.helpers import column, make_df, make_typed_df


def make_payload(headers, *rows):
    return json.dumps({"resultSets": [{"headers": headers, "rowSet": list(rows)}]})


def make_responses_df(spark, *payloads):
    request = {
        "endpoint": "game_log",
        "player_id": 1,
        "season": "2023-24",
        "http_status": 200,
    }
    records = (
        request
        | {
            "response_id": response_id,
            "fetched_at": datetime(2024, 5, 1),
            "payload": payload,
        }
        for response_id, payload in enumerate(payloads)
    )
    return make_typed_df(spark, API_RESPONSES, records)


def test_only_complete_valid_json_is_usable(spark):
    valid = make_payload(["Game_ID"], ["001"])
    expected = {
        valid: "usable",
        f" {valid}\n": "usable",
        valid.replace("]}]}", ']}, {"rowSet": 5}, "notes"]}'): "usable",
        make_payload([], 5): "usable",
        make_payload(["Game_ID"]): "empty",
        valid[:-1]: "malformed",
        f"{valid} trailing": "malformed",
        f"{valid}, {valid}": "malformed",
        f"{valid}]]": "malformed",
        f"{valid}]}}": "malformed",
        valid.replace('"001"', '"001",,'): "malformed",
        f"[{valid}]": "malformed",
        valid.replace('"', "'"): "malformed",
        make_payload("Game_ID", ["001"]): "malformed",
        '{"resultSets": []}': "malformed",
        '{"resultSets": {"headers": [], "rowSet": []}}': "malformed",
        "": "malformed",
        None: "malformed",
    }
    actual = column(
        responses.classify_responses(make_responses_df(spark, *expected)),
        "outcome",
        "response_id",
    )
    assert dict(zip(expected, actual, strict=True)) == expected


def test_values_are_cast_to_schema_type_or_null(spark):
    cases = [
        *((12, 12, 12.0), ("12", 12, 12.0), (12.0, 12, 12.0), ("1e2", 100, 100.0)),
        *((2.5, None, 2.5), (2**63 - 1, 2**63 - 1, 2.0**63), (2**63, None, 2.0**63)),
        *(
            (value, None, None)
            for value in ("n/a", "NaN", "Infinity", "1d", "", True, [1], None)
        ),
    ]
    rows = ([f"{i:03d}", value, value, -1] for i, (value, _, _) in enumerate(cases))
    responses_df = make_responses_df(
        spark, make_payload(["game_id", "Pts", "MIN", "PTS"], *rows, ["999"])
    )
    columns = ("game_id", "pts", "minutes")
    typed_df = responses.extract_rows(
        responses.classify_responses(responses_df), GAME_LOGS, columns
    )
    actual = [(row.pts, row.minutes) for row in typed_df.orderBy("game_id").collect()]
    assert actual == [
        *((as_long, as_double) for _, as_long, as_double in cases),
        (None, None),
    ]


def test_bad_responses_are_quarantined_and_do_not_supersede_valid_data(spark, tmp_path):
    headers = ["Game_ID", "PTS"]
    responses_df = make_responses_df(
        spark,
        make_payload(headers, ["001", 1]),
        make_payload(headers, ["002", 2], ["002", 2], [None, 3]),
        make_payload(headers),
        "<html>",
    )
    for _ in range(2):
        ingested_df = ingestion.ingest_responses(
            responses_df, ingestion.GAME_LOG, str(tmp_path)
        )
        assert [(row.response_id, row.game_id) for row in ingested_df.collect()] == [
            (1, "002")
        ] * 2
    quarantine = pd.read_parquet(tmp_path / "quarantine" / "game_logs")
    content = dict(zip(quarantine.reason, quarantine.content, strict=True))
    assert sorted(quarantine.reason) == ["malformed", "no_game_id"]
    assert (content["malformed"], json.loads(content["no_game_id"])) == (
        "<html>",
        [None, 3],
    )
    assert (tmp_path / "game_logs.parquet" / "season=2023-24").is_dir()


def test_failed_requests_are_written_as_pending(spark, tmp_path):
    ingestion.write_progress(make_responses_df(spark, "<html>"), str(tmp_path))
    pending = pd.read_parquet(tmp_path / "pending_requests")
    assert pending.to_numpy().tolist() == [["game_log", 1, "2023-24"]]


@pytest.mark.parametrize(
    ("file_format", "lines"),
    [
        (
            "json",
            [
                '{"player_id": 1, "game_date": "2020-01-02", "minutes": 30}',
                '{"player_i',
            ],
        ),
        (
            "csv",
            [
                "id,name,type,team,game,date,minutes",
                "1,,,,001,2020-01-02,30",
                "2,cut off",
            ],
        ),
    ],
)
def test_extracts_are_tagged_with_season_and_corrupt_records_quarantined(
    spark, tmp_path, file_format, lines
):
    landing_dir = tmp_path / "landed"
    season_dir = landing_dir / "season=2019-20"
    season_dir.mkdir(parents=True)
    (season_dir / f"extract.{file_format}").write_text("\n".join(lines))
    (season_dir / f"empty.{file_format}").touch()
    ingested_df = ingestion.ingest_extracts(
        spark, str(landing_dir), LEAGUE_LOG, file_format, str(tmp_path)
    )
    (valid_row,) = ingested_df.collect()
    assert (valid_row.season, valid_row.game_date, valid_row.minutes) == (
        "2019-20",
        date(2020, 1, 2),
        30,
    )
    corrupt_row = pd.read_parquet(tmp_path / "quarantine" / "league_log").squeeze()
    assert corrupt_row.content == lines[-1] and corrupt_row.source_file.endswith(
        f"extract.{file_format}"
    )


def test_extracts_can_be_filtered_by_season_and_season_type(spark, tmp_path):
    # The last line is intentionally truncated.
    lines = [
        '{"season_type": "Regular Season"}',
        '{"season_type": "Playoffs"}',
        '{"season_t',
    ]
    for season in ("2018-19", "2019-20"):
        (season_dir := tmp_path / "landed" / f"season={season}").mkdir(parents=True)
        (season_dir / "extract.json").write_text("\n".join(lines))
    ingested_df = ingestion.ingest_extracts(
        spark,
        str(season_dir.parent),
        LEAGUE_LOG,
        "json",
        str(tmp_path),
        ["2019-20"],
        "Regular Season",
    )
    assert ingested_df.select("season", "season_type").collect() == [
        ("2019-20", "Regular Season")
    ]
    assert (
        pd.read_parquet(tmp_path / "quarantine" / "league_log").content.tolist()
        == lines[-1:]
    )


def test_validation_reports_invalid_table_without_raising(spark):
    invalid_df = make_df(
        spark, "Player_ID string, game_id string, pts double", [("1", "a", 1.0)] * 2
    )
    report = {
        (r.measure, r.subject): r
        for r in validation.validate_game_logs(invalid_df).collect()
    }
    expected = {
        ("missing_columns", ""): 14,
        ("wrong_types", ""): 2,
        ("duplicates", ""): 1,
    }
    assert {key: report[key].n for key in expected} == expected
    assert not any(report[key].passed for key in expected)
    assert (report["nulls", "reb"].pct, report["first_date", ""].on_date) == (100, None)


def test_validation_handles_empty_tables(spark):
    empty_df = make_df(spark, "player_id bigint", [])
    report = (
        validation.validate_shots(empty_df, empty_df).toPandas().set_index("measure")
    )
    assert (
        report.amount[["rows", "season_rows", "duplicates", "orphans", "fg_pct"]]
        .eq(0)
        .all()
    )
    assert report.pct.isna().all()
    assert report.passed[["fg_pct", "max_distance", "first_date"]].tolist() == [
        False,
        None,
        None,
    ]
