"""Ingest stored monthly weather archive responses into an hourly weather table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spokecast.operators import weather
from spokecast.operators.frames import spread
from spokecast.operators.weather import ARCHIVE_RANGE, DateRange
from spokecast.sources.tables import write_table, write_tables
from spokecast.sources.workspace import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WeatherIngestResult:
    """The output tables, each written to a subdirectory of the same name."""

    hourly_weather: DataFrame
    rejected_responses: DataFrame
    month_coverage: DataFrame


def ingest_weather(
    responses: DataFrame, output_dir: str, date_range: DateRange = ARCHIVE_RANGE
) -> WeatherIngestResult:
    """Write the latest reading per timestamp in the range, with its start truncated to the month.

    Invalid responses are quarantined with a reason. Months without any readings are logged.
    """
    date_range = date_range.from_month_start()
    with cached(weather.parse_responses(spread(responses, "response_id"))) as parsed:
        readings = write_table(
            weather.get_latest_archive_readings(parsed, date_range),
            f"{output_dir}/hourly_weather",
        )
        reports = {
            "rejected_responses": parsed.filter("reason IS NOT NULL").drop("hourly"),
            "month_coverage": weather.month_coverage(parsed, readings, date_range),
        }
        result = WeatherIngestResult(
            readings, **write_tables(responses.sparkSession, reports, output_dir)
        )
    empty_months = result.month_coverage.filter("covered_hours = 0").selectExpr(
        "array_join(sort_array(collect_list(left(month_start, 7))), ', ')"
    )
    if month_labels := empty_months.first()[0]:
        log.warning("No weather readings for the months %s", month_labels)
    return result
