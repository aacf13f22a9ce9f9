"""Parsing of cached JSON responses from the stats API.

The data is in the first element of ``resultSets``, as a list of ``headers`` and a ``rowSet`` of
rows with one value per header. The player and season are available only from the request.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from formcast.functions.literals import literal
from formcast.functions.text import ascii_lower, full_match
from formcast.operators.frames import aggregate, extend, project
from formcast.operators.ranking import first_per_key
from formcast.sources.schemas import Table
from formcast.sources.tables import normalize_types

# Each level keeps its nested JSON as strings, so a malformed result set or row does not affect the
# others, and only the rows that are used get parsed.
RESPONSE_SCHEMA = "struct<resultSets: array<string>>"
RESULT_SET_SCHEMA = "struct<headers: array<string>, rowSet: array<string>>"
ROW_SCHEMA = "array<string>"

REQUEST_KEY = ("endpoint", "player_id", "season")
OUTCOMES = ("failed", "malformed", "empty", "usable")
METADATA_COLUMNS = ("response_id", "player_id", "player_name", "season")

# Columns whose API header differs from the column name.
COLUMN_TO_HEADER = {"minutes": "min"}

_NUMBER_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def _from_json_expr(json_expr: str, schema: str) -> str:
    options = ", ".join(
        literal(arg) for option in _STRICT_JSON_OPTIONS.items() for arg in option
    )
    return f"from_json({json_expr}, {literal(schema)}, map({options}))"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``headers``, ``entries`` (rows as JSON strings) and ``outcome`` to each response."""
    # Spark ignores trailing text after a JSON value. The envelope turns it into a parse error.
    envelope_expr = _from_json_expr(
        """IF(http_status = 200, concat('{"values": [', payload, '], "whole": true}'), NULL)""",
        f"`values` array<{RESPONSE_SCHEMA}>, whole boolean, error string",
    )
    is_valid = "_json.error IS NULL AND _json.whole AND size(_json.values) = 1"
    first_result_set = f"IF({is_valid}, get(_json.values[0].resultSets, 0), NULL)"
    # Generator expressions stop Catalyst from re-parsing the JSON in every downstream filter.
    parsed_df = responses.selectExpr(
        "*", f"explode(array({envelope_expr})) AS _json"
    ).selectExpr(
        *responses.columns,
        f"inline_outer(array({_from_json_expr(first_result_set, RESULT_SET_SCHEMA)})) AS (headers, entries)",
    )
    outcome_expr = """
        CASE WHEN NOT http_status <=> 200 THEN 'failed'
             WHEN headers IS NULL OR entries IS NULL THEN 'malformed'
             WHEN size(entries) = 0 THEN 'empty'
             ELSE 'usable' END"""
    return extend(parsed_df, {"outcome": outcome_expr})


def extract_rows(
    classified_df: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of each request's latest usable response, along with rejected records.

    Each row has the ``METADATA_COLUMNS`` of its response and ``columns``, cast to their types in
    ``table``. Missing headers, missing values and values of the wrong type become null. Failed or
    malformed responses and rows without a game ID have a rejection ``reason`` and their raw
    ``content``.
    """
    # Each rejected response gets its own dedup key, so one parse yields valid and rejected rows.
    responses_df = extend(
        classified_df.filter("outcome != 'empty'"),
        {
            "_rejected": "IF(outcome = 'usable', NULL, response_id)",
            "payload": "IF(outcome = 'usable', NULL, payload)",
        },
    )
    latest_df = first_per_key(
        responses_df, [*REQUEST_KEY, "_rejected"], "fetched_at DESC, response_id DESC"
    )
    header_index_exprs = {
        f"_{name}_at": f"int(array_position(_names, {literal(COLUMN_TO_HEADER.get(name, name))})) - 1"
        for name in columns
    }
    exploded_df = extend(
        latest_df,
        {"_names": f"transform(headers, header -> {ascii_lower('header')})"},
        header_index_exprs,
        {"_entry": "explode_outer(IF(outcome = 'usable', entries, NULL))"},
        {"_cells": _from_json_expr("_entry", ROW_SCHEMA)},
        {name: f"get(_cells, _{name}_at)" for name in columns},
    )
    output_exprs = {
        **{name: _try_cast_expr(name, table.columns[name]) for name in columns},
        "reason": "IF(outcome = 'usable', IF(game_id IS NULL, 'no_game_id', NULL), outcome)",
        "content": "IF(game_id IS NULL, coalesce(payload, _entry), NULL)",
    }
    return normalize_types(project(exploded_df, METADATA_COLUMNS, output_exprs), table)


def _try_cast_expr(column: str, data_type: str) -> str:
    if data_type == "string":
        return column
    if data_type == "double":
        return f"IF({full_match(column, _NUMBER_PATTERN)}, try_cast({column} AS DOUBLE), NULL)"
    decimal_expr = f"try_cast({column} AS DECIMAL(38, 18))"
    integral_expr = f"IF({full_match(column, _NUMBER_PATTERN)} AND {decimal_expr} = floor({decimal_expr}), {decimal_expr}, NULL)"
    return f"coalesce(try_cast({column} AS {data_type}), try_cast({integral_expr} AS {data_type}))"


def request_progress(classified_df: DataFrame) -> DataFrame:
    """Summarize each request: response counts by outcome, rows fetched and whether to retry."""
    sort_key = "struct(fetched_at, response_id)"
    latest_row_count = (
        f"max_by(bigint(size(entries)), {sort_key}) FILTER (WHERE outcome = 'usable')"
    )
    return aggregate(
        classified_df,
        REQUEST_KEY,
        {
            "attempts": "count(*)",
            **{
                f"n_{outcome}": f"count_if(outcome = {literal(outcome)})"
                for outcome in OUTCOMES
            },
            "last_outcome": f"max_by(outcome, {sort_key})",
            "data_rows": f"coalesce({latest_row_count}, 0)",
            "pending": "count_if(outcome IN ('usable', 'empty')) = 0",
        },
    )
