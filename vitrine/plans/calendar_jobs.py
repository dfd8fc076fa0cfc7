"""Calendar jobs: day spines, date dimension, fiscal calendars and request-time enrichment.

Every enrichment works per distinct logged request (``response_id``) and uses only
native date expressions, so it runs in one narrow pass after the de-duplication
shuffle.  Jobs that depend on "now" take a fixed ``as_of`` for reproducibility.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import dates as D
from vitrine.operators import calendars
from vitrine.sources import responses
from vitrine.tables import read_table

# Reporting zone for local request times.
REPORTING_TZ = D.DEFAULT_TZ

# Fixed reference times of the relative-period jobs.
RELATIVE_AS_OF = "2026-06-30"
METADATA_AS_OF = "2026-07-01 00:00:00"


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    resp = read_table(spark, base_dir, "api_responses").select("response_id", "requested_at")
    return responses.distinct_responses(resp)


def _request_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    resp = read_table(spark, base_dir, "api_responses").select("requested_at")
    return resp.agg(F.to_date(F.min("requested_at")).alias("start"),
                    F.date_add(F.to_date(F.max("requested_at")), 1).alias("end"))


def request_day_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every calendar day from the first to the last request date (end exclusive of the day after)."""
    return calendars.date_spine_between(_request_bounds(spark, base_dir), "start", "end", "day")


def date_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar dimension (35 attributes per day) over the span of logged requests."""
    return calendars.date_dimension(request_day_spine(spark, base_dir))


def fiscal_year_dates(spark: SparkSession, base_dir: str, year_end_month: int = 12,
                      week_start_day: int = 1, shift_year: int = 1) -> DataFrame:
    """52/53-week fiscal year, bounds and week number for each day of the request span."""
    return calendars.fiscal_year_dates(request_day_spine(spark, base_dir), year_end_month, week_start_day, shift_year)


def fiscal_periods(spark: SparkSession, base_dir: str, year_end_month: int = 12,
                   week_start_day: int = 1, shift_year: int = 1) -> DataFrame:
    """4-5-4 retail periods for each day of the request span."""
    return calendars.fiscal_periods(fiscal_year_dates(spark, base_dir, year_end_month, week_start_day, shift_year))


def request_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric date parts and English day and month names of each request."""
    d = F.to_date("requested_at")
    return _requests(spark, base_dir).select(
        "response_id", d.alias("request_date"),
        F.dayofmonth(d).alias("day_of_month"), F.dayofyear(d).alias("day_of_year"),
        D.day_of_week_iso(d).alias("day_of_week"), D.day_of_week_sunday(d).alias("day_of_week_sun"),
        D.day_name(d, True).alias("day_name"), D.day_name(d, False).alias("day_name_long"),
        D.month_name(d, True).alias("month_name"), D.month_name(d, False).alias("month_name_long"))


def request_week_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sunday-based week and ISO week bounds and numbers of each request."""
    d = F.to_date("requested_at")
    return _requests(spark, base_dir).select(
        "response_id", D.week_start(d).alias("week_start"), D.week_end(d).alias("week_end"),
        D.week_of_year(d).alias("week_of_year"), D.iso_week_start(d).alias("iso_week_start"),
        D.iso_week_end(d).alias("iso_week_end"), D.iso_week_of_year(d).alias("iso_week_of_year"))


def request_times_local(spark: SparkSession, base_dir: str, tz: str = REPORTING_TZ) -> DataFrame:
    """Request times as wall-clock time of the reporting zone, with the local date."""
    local = D.convert_timezone("requested_at", tz, "UTC")
    return _requests(spark, base_dir).select(
        "response_id", local.alias("requested_at_local"), F.to_date(local).alias("local_date"))


def request_epoch_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request times as Unix epoch seconds (with fraction), whole seconds, and back."""
    secs = D.to_epoch_seconds("requested_at")
    return _requests(spark, base_dir).select(
        "response_id", secs.alias("epoch_seconds"), F.floor(secs).cast("bigint").alias("epoch_whole")
    ).withColumn("back_to_timestamp", D.from_epoch_seconds("epoch_whole"))


def relative_period_tags(spark: SparkSession, base_dir: str, as_of: str = RELATIVE_AS_OF) -> DataFrame:
    """Days ago, yesterday, last week and last month tags relative to ``as_of``."""
    d = F.to_date("requested_at")
    today = D.lit_date(as_of)
    lw = D.start_of_week_n_weeks_from(as_of, -1)
    lm = D.start_of_month_n_months_from(as_of, -1)
    return _requests(spark, base_dir).select(
        "response_id",
        F.datediff(today, d).cast("int").alias("days_ago"),
        (d == F.date_sub(today, 1)).alias("is_yesterday"),
        lw.alias("last_week_start"),
        ((d >= lw) & (d < F.date_add(lw, 7))).alias("is_last_week"),
        lm.alias("last_month_start"),
        (F.trunc(d, "month") == lm).alias("is_last_month"),
        D.month_name(lm, True).alias("last_month_name"))


def periods_since_update(spark: SparkSession, base_dir: str, as_of: str = METADATA_AS_OF) -> DataFrame:
    """Days and months crossed since each object row's metadata time, and that time rounded to midnight."""
    ts = D.parse_metadata_ts("metadataDate")
    now = D.lit_ts(as_of)
    rows = read_table(spark, base_dir, "objects").select("objectID", ts.alias("metadata_ts"))
    return rows.select(
        "objectID", "metadata_ts",
        D.days_between("metadata_ts", now).alias("days_since"),
        D.months_between_boundaries("metadata_ts", now).alias("months_since"),
        D.round_to_midnight("metadata_ts").alias("rounded_day"))
