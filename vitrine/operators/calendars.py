"""Calendar tables: date spines, a date dimension and 52/53-week fiscal calendars.

Calendars are small (one row per day) and their size is bounded by the date span,
so they are safe to broadcast onto fact tables.  Spines are generated inside the
plan from bounds computed by an aggregate; nothing is collected to the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import dates as D

_PARTS = ("day", "week", "month", "quarter", "year", "hour", "minute", "second")


def date_spine_between(bounds: DataFrame, start: str, end: str, datepart: str = "day") -> DataFrame:
    """Column ``date_<part>`` = start + i parts for every i with start + i parts < end.

    ``bounds`` is a one-row frame holding the ``start`` and ``end`` columns (dates or
    timestamps).  The end is exclusive; an empty or inverted range raises at run time.
    """
    if datepart not in _PARTS:
        raise ValueError(f"unsupported datepart {datepart!r}")
    s, e = F.col(start), F.col(end)
    checked_end = F.when(e > s, e).otherwise(
        F.raise_error(F.lit("date spine needs start < end")))
    if datepart in ("day", "week", "month", "quarter", "year"):
        step = {"day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months",
                "year": "1 year"}[datepart]
        seq = F.sequence(s.cast("date"), checked_end.cast("date"), F.expr(f"interval {step}"))
        out = bounds.select(F.explode(seq).alias(f"date_{datepart}"))
        return out.where(F.col(f"date_{datepart}") < e.cast("date"))
    seq = F.sequence(s.cast("timestamp_ntz"), checked_end.cast("timestamp_ntz"),
                     F.expr(f"interval 1 {datepart}"))
    out = bounds.select(F.explode(seq).alias(f"date_{datepart}"))
    return out.where(F.col(f"date_{datepart}") < e.cast("timestamp_ntz"))


def date_spine(spark: SparkSession, datepart: str, start_date, end_date) -> DataFrame:
    """Spine between two literal bounds, end exclusive."""
    bounds = spark.range(1).select(D.lit_date(start_date).alias("s"), D.lit_date(end_date).alias("e"))
    return date_spine_between(bounds, "s", "e", datepart)


def base_dates(spark: SparkSession, start_date=None, end_date=None, n_dateparts: int | None = None,
               datepart: str = "day", as_of=None) -> DataFrame:
    """Timestamp spine between two dates, or from ``as_of`` - n parts up to the day after ``as_of``."""
    if start_date is not None and end_date is not None:
        bounds = spark.range(1).select(D.lit_ts(start_date).alias("s"), D.lit_ts(end_date).alias("e"))
    elif n_dateparts and as_of is not None:
        today = D.lit_date(as_of).cast("timestamp_ntz")
        unit = "DAY" if datepart == "week" else datepart.upper()
        count = -7 * n_dateparts if datepart == "week" else -n_dateparts
        bounds = spark.range(1).select(F.timestamp_add(unit, F.lit(count), today).alias("s"),
                                       F.timestamp_add("DAY", F.lit(1), today).alias("e"))
    else:
        raise ValueError("give start_date and end_date, or n_dateparts with as_of")
    spine = date_spine_between(bounds, "s", "e", datepart)
    name = f"date_{datepart}"
    return spine.select(F.col(name).cast("timestamp_ntz").alias(name))


def date_dimension(days: DataFrame, date_col: str = "date_day") -> DataFrame:
    """One row per day with 35 calendar attributes.

    ``day_of_week`` is ISO (Monday = 1).  Weeks are Sunday-based, ISO weeks Monday-based.
    Prior-year days are one calendar year back and 364 days back (same weekday).
    """
    d = F.col(date_col).cast("date")
    base = days.select(d.alias("date_day")).select(
        "date_day",
        F.add_months("date_day", -12).alias("prior_year_date_day"),
        F.date_sub("date_day", 364).alias("prior_year_over_year_date_day"))
    dd, py, pyoy = F.col("date_day"), F.col("prior_year_date_day"), F.col("prior_year_over_year_date_day")
    quarter_start = F.trunc(dd, "quarter")
    return base.select(
        dd.alias("date_day"),
        F.date_sub(dd, 1).alias("prior_date_day"),
        F.date_add(dd, 1).alias("next_date_day"),
        py, pyoy,
        D.day_of_week_iso(dd).alias("day_of_week"),
        D.day_name(dd, short=False).alias("day_of_week_name"),
        D.day_name(dd, short=True).alias("day_of_week_name_short"),
        F.dayofmonth(dd).alias("day_of_month"),
        F.dayofyear(dd).alias("day_of_year"),
        D.week_start(dd).alias("week_start_date"),
        D.week_end(dd).alias("week_end_date"),
        D.week_start(pyoy).alias("prior_year_week_start_date"),
        D.week_end(pyoy).alias("prior_year_week_end_date"),
        D.week_of_year(dd).alias("week_of_year"),
        D.iso_week_start(dd).alias("iso_week_start_date"),
        D.iso_week_end(dd).alias("iso_week_end_date"),
        D.iso_week_start(pyoy).alias("prior_year_iso_week_start_date"),
        D.iso_week_end(pyoy).alias("prior_year_iso_week_end_date"),
        D.iso_week_of_year(dd).alias("iso_week_of_year"),
        D.week_of_year(pyoy).alias("prior_year_week_of_year"),
        D.iso_week_of_year(pyoy).alias("prior_year_iso_week_of_year"),
        F.month(dd).alias("month_of_year"),
        D.month_name(dd, short=False).alias("month_name"),
        D.month_name(dd, short=True).alias("month_name_short"),
        F.trunc(dd, "month").alias("month_start_date"),
        F.last_day(dd).alias("month_end_date"),
        F.trunc(py, "month").alias("prior_year_month_start_date"),
        F.last_day(py).alias("prior_year_month_end_date"),
        F.quarter(dd).alias("quarter_of_year"),
        quarter_start.alias("quarter_start_date"),
        F.date_sub(F.add_months(quarter_start, 3), 1).alias("quarter_end_date"),
        F.year(dd).alias("year_number"),
        F.trunc(dd, "year").alias("year_start_date"),
        F.last_day(F.make_date(F.year(dd), F.lit(12), F.lit(1))).alias("year_end_date"),
    )


def fiscal_year_dates(days: DataFrame, year_end_month: int = 12, week_start_day: int = 1,
                      shift_year: int = 1) -> DataFrame:
    """The 52/53-week fiscal year and its week for every ``date_day``.

    Weeks start on ISO weekday ``week_start_day``.  A year closes with the week that ends nearest the last
    day of ``year_end_month`` and is numbered calendar year - ``shift_year``; the next day starts a new one.
    """
    day, year = F.col("date_day"), F.year("date_day")

    def week_start(date: Column) -> Column:
        return F.date_sub(date, F.pmod(F.weekday(date) + 1 - week_start_day, F.lit(7)))

    def closing_day(of_year: Column) -> Column:
        # A week that holds the third day before the month's end ends at most three days from it.
        month_end = F.last_day(F.make_date(of_year, F.lit(year_end_month), F.lit(1)))
        return F.date_add(week_start(F.date_sub(month_end, 3)), 6)

    closing_year = (F.when(closing_day(year - 1) >= day, year - 1).when(closing_day(year) >= day, year).otherwise(year + 1))
    return days.select("date_day", closing_year.alias("_year")).select(
        "date_day",
        (F.col("_year") - shift_year).alias("fiscal_year_number"),
        F.date_add(closing_day(F.col("_year") - 1), 1).alias("fiscal_year_start_date"),
        closing_day(F.col("_year")).alias("fiscal_year_end_date"),
        week_start(day).alias("week_start_date"),
        F.date_add(week_start(day), 6).alias("week_end_date"),
    ).withColumn("fiscal_week_of_year", (F.floor(F.datediff("date_day", "fiscal_year_start_date") / 7) + 1).cast("int"))


def fiscal_periods(fiscal_dates: DataFrame, weeks_per_period: tuple[int, ...] = (4, 5, 4)) -> DataFrame:
    """Retail periods on a 52/53-week fiscal calendar.

    Every quarter repeats the pattern ``weeks_per_period``: (4, 5, 4) by default, (4, 4, 5) and
    (5, 4, 4) being the other usual ones.  A 53rd week belongs to the year's last period.
    """
    per_quarter = len(weeks_per_period)
    first_weeks = list(accumulate(weeks_per_period * 4, initial=1))[:-1]
    week = F.col("fiscal_week_of_year")
    begun = F.filter(F.lit(first_weeks), lambda first: first <= week)
    return fiscal_dates.withColumn("_begun", begun).select(
        "date_day", "fiscal_year_number", "week_start_date", "week_end_date", "fiscal_week_of_year",
        (week - F.element_at("_begun", -1) + 1).cast("int").alias("fiscal_week_of_period"),
        F.size("_begun").alias("fiscal_period_number"),
        F.ceil(F.size("_begun") / per_quarter).cast("int").alias("fiscal_quarter_number"),
        ((F.size("_begun") - 1) % per_quarter + 1).cast("int").alias("fiscal_period_of_quarter"),
    )
