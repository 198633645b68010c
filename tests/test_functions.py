"""Test column expressions against hand-computed values and Python reference implementations."""

from __future__ import annotations

import csv
import io
import math
import random
from fractions import Fraction

import pytest
from dateutil.easter import easter
from pyspark.sql.functions import array, floor

from spokecast.functions import clock, csv_text, holidays, stats
from spokecast.functions.geo import parse_millidegrees
from spokecast.functions.literals import (
    build_range_predicate,
    sql_double_array,
    sql_string_array,
)
from spokecast.operators.calendar import holiday_dates
from spokecast.sources.tables import create_dataframe
from tests.compare import rows
from tests.samples import at, parse_date


def evaluate(spark, expression, values, data_type="STRING"):
    """Evaluate the expression with ``values`` as column ``x`` and collect the results."""
    df = create_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_trip_time_requires_supported_format_and_valid_timestamp(
    spark, setting, ansi
):
    setting("spark.sql.ansi.enabled", ansi)
    valid = {
        "2016-10-01 00:00:07": at("2016-10-01 00:00:07"),
        "2025-01-06 08:05:00.123": at("2025-01-06 08:05:00.123"),
        "2024-02-29 23:59:59.999999": at("2024-02-29 23:59:59.999999"),
        "9/1/2014 8:15:00": at("2014-09-01 08:15"),
        "06/01/2015 08:15": at("2015-06-01 08:15"),
        "3/9/2025 2:30": at("2025-03-09 02:30"),
    }
    invalid = [
        None,
        "2025-01-06",
        "2025-01-06 08:05",
        "2025-01-06T08:05:00",
        "2025-1-6 08:05:00",
        " 2025-01-06 08:05:00",
        "2025-01-06 08:05:00\n",
        "2025-01-06 08:05:00Z",
        "2025-01-06 08:05:00.1234567",
        "2025-02-29 08:05:00",
        "2025-01-06 24:00:00",
        "2025-01-06 23:59:60",
        "0000-01-06 08:05:00",
        "13/1/2015 8:15",
        "6/1/15 8:15",
        "6/1/2015 8:5",
    ]
    parsed = evaluate(spark, clock.parse_trip_time("x"), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_hour_functions_are_independent_of_session_time_zone(spark, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    times = [at("2025-03-09 02:30"), at("2024-11-03 01:59"), at("1969-12-31 23:01")]
    df = create_dataframe(spark, [(time,) for time in times], "x TIMESTAMP_NTZ")
    result_df = df.withColumn("n", clock.to_epoch_hour("x")).select(
        clock.truncate_to_hour("x"), clock.from_epoch_hour("n"), clock.hour_of_week("x")
    )
    hour_starts = [time.replace(minute=0) for time in times]
    assert rows(result_df) == sorted(
        (ts, ts, ts.weekday() * 24 + ts.hour) for ts in hour_starts
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_fields_round_trip_through_csv_writer(spark, quoting):
    rng = random.Random(quoting)
    records = [
        ["".join(rng.choices('ab,," \\é$', k=rng.randrange(6))) for _ in range(3)]
        for _ in range(200)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = create_dataframe(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "x STRING"
    )
    parsed_df = lines_df.withColumn("f", csv_text.split_raw_fields("x")).select(
        array(*(csv_text.unquote(f"f[{i}]") for i in range(3))),
        csv_text.field_count("x"),
    )
    assert [tuple(row) for row in parsed_df.collect()] == [
        (record, 3) for record in records
    ]


def test_stray_quote_handling_matches_csv_reader(spark):
    lines = ['5" x,6" y', '"a,b"c,d', ' "a,b"']
    df = create_dataframe(spark, zip(lines), "x STRING").withColumn(
        "f", csv_text.split_raw_fields("x")
    )
    fields_df = df.select(csv_text.unquote("f[0]"), csv_text.unquote("f[1]"))
    assert [list(row) for row in fields_df.collect()] == list(csv.reader(lines))


def test_only_exact_null_tokens_become_null(spark):
    non_null_tokens = ["Null", " NA", "\\n", "none", " "]
    values = evaluate(
        spark, csv_text.null_if_token("x"), [*csv_text.NULL_TOKENS, *non_null_tokens]
    )
    assert values == [None] * 20 + non_null_tokens


def test_grid_cells_are_exact_at_any_coordinate_precision(spark):
    decimals = [
        "40.70",
        "40.7",
        "-73.981",
        "-73.98",
        "-0.001",
        "-0",
        "0040.715",
        "40." + "9" * 60,
    ]
    cells = evaluate(spark, floor(parse_millidegrees("x") / 10), decimals)
    assert cells == [math.floor(Fraction(text) * 100) for text in decimals]
    invalid = ["40,7", "4e1", "+40.7", ".5", "40.", " 40", "40\n", "٤٠", "--4", ""]
    assert evaluate(spark, parse_millidegrees("x"), invalid) == [None] * len(invalid)


def test_holiday_name_matches_known_dates(spark):
    expected = {
        "2024-01-01": "New Year's Day",
        "2021-01-18": "Martin Luther King Jr. Day",
        "2021-01-20": "Inauguration Day",
        "2025-01-20": "Inauguration Day",
        "2013-01-20": None,
        "2024-02-19": "Washington's Birthday",
        "2024-03-31": "Easter",
        "2021-05-31": "Memorial Day",
        "2021-05-24": None,
        "2013-06-19": "Juneteenth",
        "2021-07-04": "Independence Day",
        "2021-07-05": None,
        "2024-09-02": "Labor Day",
        "2024-10-14": "Columbus Day",
        "2024-10-31": "Halloween",
        "2024-11-11": "Veterans Day",
        "2023-11-23": "Thanksgiving Day",
        "2023-11-30": None,
        "2024-12-25": "Christmas Day",
    }
    names = evaluate(
        spark, holidays.holiday_name("x"), map(parse_date, expected), "DATE"
    )
    assert names == list(expected.values())


def test_easter_matches_dateutil_for_1000_years(spark):
    years_df = spark.range(1600, 2600).selectExpr(
        "make_timestamp_ntz(id, 6, 1, 0, 0, 0) AS datetime"
    )
    dates_df = holiday_dates(years_df, {"Easter": holidays.easter_sunday()})
    assert rows(dates_df, "date") == [(easter(year),) for year in range(1600, 2600)]


def test_degenerate_statistics_are_null(spark):
    df = create_dataframe(
        spark, [(0.1, 1.0), (0.1, 2.0), (7.0, None)], "x DOUBLE, y DOUBLE"
    )
    non_null_df = df.dropna()
    assert df.agg(stats.correlation("x", "y")).first()[0] is None
    assert non_null_df.agg(stats.r_squared("y", "x")).first()[0] is None
    values = [1.5, None, math.nan, math.inf, -math.inf]
    assert (
        evaluate(spark, stats.finite_or_null("x"), values, "DOUBLE")
        == [1.5] + [None] * 4
    )


@pytest.mark.parametrize("constant", [12.3, 0.1, 1e9 / 7])
def test_constant_column_has_null_correlation_and_r2_across_partitions(
    spark, setting, constant
):
    setting("spark.sql.adaptive.enabled", False)
    df = spark.range(0, 997, 1, 7).selectExpr(
        f"{constant}D AS x", "sin(id) AS y", "id % 5 AS g"
    )
    agg_exprs = (
        stats.correlation("x", "y"),
        stats.correlation("y", "x"),
        stats.r_squared("y", "x"),
    )
    assert rows(df.groupBy("g").agg(*agg_exprs).drop("g")) == [(None, None, None)] * 5


def test_custom_time_formats_preserve_local_time(spark):
    raw_times = [
        "2025-03-09T02:30:00.25",
        "09.03.2025 02:30",
        "2025-02-30T08:00:00",
        "2025-03-09T02",
    ]
    parse_expr = clock.parse_trip_time("x", [clock.ISO_8601, "dd.MM.yyyy HH:mm"])
    expected = [at("2025-03-09 02:30:00.25"), at("2025-03-09 02:30"), None, None]
    assert evaluate(spark, parse_expr, raw_times, "STRING") == expected


def test_range_predicate_excludes_largest_gaps(spark):
    filtered_df = spark.range(40).filter(
        build_range_predicate("id", [30, 1, 2, 4, 20], most=3)
    )
    assert [value for (value,) in rows(filtered_df)] == [1, 2, 3, 4, 20, 30]
    assert spark.range(40).filter(build_range_predicate("id", [])).isEmpty()


def test_array_literals_round_trip_through_sql(spark):
    strings = ["it's", "back\\slash", "\\'", ""]
    doubles = [0.1 + 0.2, -1e-300, 1e22]
    row = (
        spark.range(1)
        .selectExpr(sql_string_array(strings), sql_double_array(doubles))
        .first()
    )
    assert tuple(row) == (strings, doubles)
