from datetime import date

import pytest

from formcast.functions import basketball, bins, dates, numbers
from formcast.functions.literals import literal
from tests.helpers import make_df


def evaluate_expr(spark, expression, data_type, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in df.selectExpr(expression).collect()]


def assert_expr_results(spark, expression, data_type, cases):
    assert (
        dict(
            zip(cases, evaluate_expr(spark, expression, data_type, cases), strict=True)
        )
        == cases
    )


@pytest.mark.parametrize(
    "value", ["it's a \\ b", "", -1e-9, 0.44, 2**40, date(2024, 2, 29), None]
)
def test_literals_round_trip_through_sql(spark, value):
    (parsed,) = evaluate_expr(spark, literal(value), "int", [0])
    assert parsed == value and type(parsed) is type(value)


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    valid = ["APR 03, 2021", "apr 03, 2021", "aPr 03, 2021", "2021-04-03"]
    # Synthetic examples of the malformed dates typical of scraped data.
    invalid = [
        *(
            None,
            "",
            "TBD",
            "FEB 30, 2021",
            "2021-02-29",
            "APR 3, 2021",
            "April 03, 2021",
        ),
        *(
            " 2021-04-03",
            "2021-04-03\n",
            "2021-4-3",
            "20210403",
            "XYZ 03, 2021",
            "0000-01-01",
        ),
    ]
    cases = dict.fromkeys(valid, date(2021, 4, 3)) | dict.fromkeys(invalid)
    assert_expr_results(
        spark,
        dates.parse_date("x", (dates.NAMED_MONTH_FORMAT, dates.ISO_FORMAT)),
        "string",
        cases,
    )


def test_parse_date_compact_format(spark):
    cases = {
        "20240229": date(2024, 2, 29),
        "20230229": None,
        "00000000": None,
        "2024029": None,
    }
    assert_expr_results(
        spark, dates.parse_date("x", (dates.COMPACT_FORMAT,)), "string", cases
    )


def test_days_into_season_requires_four_digit_year(spark):
    cases = {
        "22019": 30,
        "22020": -336,
        "220190": 30,
        "2201": None,
        "2abcd": None,
        "2 019": None,
    }
    assert_expr_results(
        spark, dates.days_into_season("DATE '2019-10-31'", "x"), "string", cases
    )


@pytest.mark.parametrize(("include_lowest", "at_zero"), [(True, "low"), (False, None)])
def test_bins_are_right_inclusive(spark, include_lowest, at_zero):
    bin_spec = bins.BinSpec((0, 10, 48), ("low", "high"), include_lowest)
    cases = {
        -1.0: None,
        0.0: at_zero,
        10.0: "low",
        10.5: "high",
        48.0: "high",
        49.0: None,
    }
    assert_expr_results(spark, bins.cut("x", bin_spec), "double", cases | {None: None})


def test_bin_spec_rejects_mismatched_edges_and_labels():
    with pytest.raises(ValueError, match="ascending edges"):
        bins.BinSpec((0, 10), ("low", "high"))


def test_one_hot_encodes_null_as_zero(spark):
    columns = bins.one_hot("x", ("Early", "Late"), "phase")
    assert list(columns) == ["phase_early", "phase_late"]
    assert_expr_results(
        spark, columns["phase_late"], "string", {"Late": 1, "Early": 0, None: 0}
    )


def test_equal_width_bin_tolerates_floating_point_error_at_edges(spark):
    cases = {0.0: 1, 0.3 - 1e-12: 4, 0.3 - 1e-6: 3, 1.0: 10}
    assert_expr_results(
        spark, bins.equal_width_bin("x", "0D", "1D", 10), "double", cases
    )


def test_clip_preserves_null(spark):
    assert_expr_results(
        spark, numbers.clip("x", 0, 3), "int", {-1: 0, 2: 2, 9: 3, None: None}
    )


def test_division_by_zero_returns_null(spark):
    assert_expr_results(spark, numbers.percent("1", "x"), "int", {0: None, 4: 25.0})
    assert_expr_results(
        spark, numbers.minmax_scale("5", "5", "x"), "int", {5: None, 9: 0.0}
    )


def test_matchup_parsing(spark):
    matchups = ["AAA vs. BBB", "AAA @ BBB ", "AAA VS. bbb", "AAA vs BBB", "  ", None]
    assert evaluate_expr(spark, basketball.home_flag("x"), "string", matchups) == [
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    opponents = evaluate_expr(spark, basketball.parse_opponent("x"), "string", matchups)
    assert opponents == ["BBB", "BBB", "bbb", "BBB", None, None]
    assert (
        evaluate_expr(spark, basketball.parse_team("x"), "string", matchups)
        == ["AAA"] * 4 + [None] * 2
    )
