"""Ordered, recency, completeness and anomaly checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.checks.core import col, where
from vitrine.functions import dates as D
from vitrine.functions.numeric import log_natural
from vitrine.operators.calendars import date_spine_between
from vitrine.operators.ordered import with_previous

_PARTS = ("second", "minute", "hour", "day", "week", "month", "quarter", "year")


def _minus(ts, datepart: str, interval: int):
    if datepart not in _PARTS:
        raise ValueError(f"unsupported datepart {datepart!r}")
    if datepart == "week":
        return F.timestamp_add("DAY", F.lit(-7 * interval), ts)
    return F.timestamp_add(datepart.upper(), F.lit(-interval), ts)


# ----------------------------------------------------------------------------- order

def sequential_values(df: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                      group_by: Sequence[str] = (), order_tiebreak: Sequence[str] = ()) -> DataFrame:
    """Rows whose sorted value is not the previous value plus ``interval`` (of ``datepart``).

    Repeated values fail.  The first value of each group passes.
    """
    data = df.select(*group_by, column, *order_tiebreak)
    prev = with_previous(data, [column, *order_tiebreak], [column], partition_by=group_by)
    p = F.col(f"prev_{column}")
    expected = (F.timestamp_add(datepart.upper(), F.lit(interval), p) if datepart else p + F.lit(interval))
    if datepart:
        expected = expected.cast(df.schema[column].dataType)
    return prev.where(p.isNotNull() & ~(col(column) == expected)) \
        .withColumnRenamed(f"prev_{column}", f"previous_{column}")


def values_increasing(df: DataFrame, column: str, sort_column: str | None = None, strictly: bool = True,
                      group_by: Sequence[str] = (), step=None, decreasing: bool = False,
                      row_condition=None, keep: Sequence[str] = ()) -> DataFrame:
    """Rows breaking (strict) monotonic order along ``sort_column``, or an exact ``step``.

    A NULL predecessor passes.  ``sort_column`` defaults to the column itself and should
    be unique within a group for a deterministic order.
    """
    sort_column = sort_column or column
    cols = list(dict.fromkeys([*group_by, sort_column, column, *keep]))
    data = where(df, row_condition).select(*cols)
    prev = with_previous(data, [sort_column], [column], partition_by=group_by)
    cur, p = col(column), F.col(f"prev_{column}")
    if step is not None:
        ok = (p - cur == F.lit(step)) if decreasing else (cur - p == F.lit(step))
    elif decreasing:
        ok = (cur < p) if strictly else (cur <= p)
    else:
        ok = (cur > p) if strictly else (cur >= p)
    return prev.where(p.isNotNull() & ~F.coalesce(ok, F.lit(True)))


def mutually_exclusive_ranges(df: DataFrame, lower_bound_column: str, upper_bound_column: str,
                              partition_by: Sequence[str] = (), gaps: str = "allowed",
                              zero_length_range_allowed: bool = False,
                              order_tiebreak: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Ranges that are malformed or overlap the next range, with a ``reason``.

    ``bounds``: lower must be below upper (or equal when zero length is allowed); a NULL
    bound fails.  ``overlap``/``gap``: relative to the next range's lower bound, upper
    must be <= (``allowed``), = (``not_allowed``) or < (``required``) it.  Ranges with
    equal lower bounds follow ``order_tiebreak``, or their upper bounds if none is given.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    lo, hi = col(lower_bound_column), col(upper_bound_column)
    cols = list(dict.fromkeys([*partition_by, lower_bound_column, upper_bound_column, *order_tiebreak, *keep]))
    data = df.select(*cols)
    bound_ok = (lo <= hi) if zero_length_range_allowed else (lo < hi)
    malformed = data.where(~F.coalesce(bound_ok, F.lit(False))).withColumn("reason", F.lit("bounds"))
    # Each range is judged from the row of the one after it, which carries all its columns.
    pairs = with_previous(data, [lower_bound_column, *(order_tiebreak or [upper_bound_column])], cols,
                          partition_by=partition_by, prefix="_p_")
    before, end = F.col(f"_p_{lower_bound_column}"), F.col(f"_p_{upper_bound_column}")
    apart = {"allowed": end <= lo, "not_allowed": end == lo, "required": end < lo}[gaps]
    reason = "overlap" if gaps == "allowed" else ("gap" if gaps == "not_allowed" else "no_gap")
    return malformed.unionByName(pairs.where(before.isNotNull() & ~apart).select(
        *(F.col(f"_p_{c}").alias(c) for c in cols), F.lit(reason).alias("reason")))


# ----------------------------------------------------------------------------- recency

def recency(df: DataFrame, field: str, datepart: str, interval: int, as_of, group_by: Sequence[str] = (),
            ignore_time_component: bool = False) -> DataFrame:
    """Groups whose latest ``field`` is older than ``as_of`` minus the interval.

    Empty input passes, and so does a group whose values are all NULL.
    """
    now = D.lit_ts(as_of)
    threshold = _minus(now, datepart, interval)
    latest = F.max(col(field))
    if ignore_time_component:
        cond = F.col("most_recent").cast("date") < threshold.cast("date")
    else:
        cond = F.col("most_recent") < threshold
    agg = df.groupBy(*group_by).agg(latest.alias("most_recent")) if group_by else \
        df.agg(latest.alias("most_recent"))
    return agg.where(cond)


def recent_data(df: DataFrame, column: str, datepart: str, interval: int, as_of, row_condition=None) -> DataFrame:
    """One row when the latest non-future value is older than ``as_of`` minus the interval.

    Future values are ignored; empty input counts as 1970-01-01 and fails.
    """
    now = D.lit_ts(as_of)
    data = where(df, row_condition).where(col(column).cast("timestamp_ntz") <= now)
    latest = F.coalesce(F.max(col(column).cast("timestamp_ntz")), D.lit_ts("1970-01-01 00:00:00"))
    return data.agg(latest.alias("last_value")).where(F.col("last_value") < _minus(now, datepart, interval))


def grouped_recent_data(df: DataFrame, group_by: Sequence[str], timestamp_column: str, datepart: str,
                        interval: int, as_of, row_condition=None) -> DataFrame:
    """Stale groups (latest non-future value older than the threshold); NULL-keyed groups are skipped."""
    now = D.lit_ts(as_of)
    data = where(df, row_condition).where(col(timestamp_column).cast("timestamp_ntz") <= now)
    for g in group_by:
        data = data.where(col(g).isNotNull())
    agg = data.groupBy(*group_by).agg(F.max(col(timestamp_column)).alias("last_value"))
    return agg.where(F.col("last_value") < _minus(now, datepart, interval))


# ----------------------------------------------------------------------------- completeness

def data_for_every_n_datepart(df: DataFrame, date_col: str, date_part: str = "day", interval: int | None = None,
                              test_start_date=None, test_end_date=None, row_condition=None,
                              exclusion_condition: str | None = None) -> DataFrame:
    """Periods (of ``interval`` x ``date_part`` from the start) with no rows.

    Bounds default to the data's first and last date, the end exclusive; the start is
    truncated to the period.  ``exclusion_condition`` (SQL over ``period_start``) keeps
    only the missing periods for which it is true, e.g. to ignore weekends.
    """
    missing = _missing_periods(df, date_col, date_part, interval, test_start_date, test_end_date, row_condition)
    return missing.where(exclusion_condition) if exclusion_condition else missing


def _missing_periods(df, date_col, date_part, interval, test_start_date, test_end_date, row_condition):
    data = where(df, row_condition).select(F.to_date(col(date_col)).alias("_d")).where("_d is not null")
    part = date_part
    trunc_unit = {"day": "day", "week": "week", "month": "month", "quarter": "quarter", "year": "year"}[part]
    if test_start_date is not None and test_end_date is not None:
        bounds = data.sparkSession.range(1).select(D.lit_date(test_start_date).alias("start"),
                                                   D.lit_date(test_end_date).alias("end"))
    else:
        bounds = data.agg(F.min("_d").alias("start"), F.max("_d").alias("end"))
        if test_start_date is not None:
            bounds = bounds.withColumn("start", D.lit_date(test_start_date))
        if test_end_date is not None:
            bounds = bounds.withColumn("end", D.lit_date(test_end_date))
    bounds = bounds.withColumn("start", D.truncate_date("start", trunc_unit))
    bounds = bounds.where(F.col("start") < F.col("end"))  # the end is exclusive: one day has no period to test
    spine = date_spine_between(bounds, "start", "end", part).withColumnRenamed(f"date_{part}", "period_start")
    periods = data.select(D.truncate_date("_d", trunc_unit).alias("period_start")).distinct()
    if interval and interval > 1:
        start = bounds.select("start")
        def bucket(frame):
            idx = {"day": F.datediff("period_start", "start"),
                   "week": F.floor(F.datediff("period_start", "start") / 7),
                   "month": F.months_between("period_start", "start").cast("int"),
                   "quarter": F.floor(F.months_between("period_start", "start") / 3),
                   "year": F.floor(F.months_between("period_start", "start") / 12)}[part]
            return frame.crossJoin(F.broadcast(start)).select(F.floor(idx / interval).alias("_bucket"),
                                                              "period_start")
        spine_b = bucket(spine).groupBy("_bucket").agg(F.min("period_start").alias("period_start"))
        seen = bucket(periods).select("_bucket").distinct()
        return spine_b.join(seen, "_bucket", "left_anti").select("period_start")
    return spine.join(periods, "period_start", "left_anti")


# ----------------------------------------------------------------------------- outliers

def within_n_stdevs(df: DataFrame, column: str, group_by: Sequence[str] = (), sigma_threshold: float = 3,
                    value_name: str = "total") -> DataFrame:
    """Groups whose summed value lies more than ``sigma_threshold`` sample deviations from the
    mean of the group sums.  The one-row statistics are broadcast, never a global window."""
    sums = df.groupBy(*group_by).agg(F.coalesce(F.sum(col(column)), F.lit(0)).alias(value_name))
    stats = sums.agg(F.avg(value_name).alias("_mean"), F.stddev_samp(value_name).alias("_sd"))
    scored = sums.crossJoin(F.broadcast(stats)).withColumn("z", F.try_divide(
        F.col(value_name) - F.col("_mean"), F.col("_sd")))
    return scored.where(F.abs(F.col("z")) > sigma_threshold).drop("_mean", "_sd")


def within_n_moving_stdevs(df: DataFrame, column: str, date_column: str, group_by: Sequence[str] = (),
                           period: str = "day", lookback_periods: int = 1, trend_periods: int = 7,
                           test_periods: int = 14, sigma_threshold: float = 3,
                           sigma_threshold_upper: float | None = None, sigma_threshold_lower: float | None = None,
                           take_diffs: bool = True, take_logs: bool = True, as_of=None,
                           report_from=None, report_to=None) -> DataFrame:
    """Periods whose (log, differenced) sum breaks from the trend of the preceding periods.

    Sum per period and group; optional natural log (0, negative or NULL give 0);
    optional difference from the value ``lookback_periods`` rows back; z-score against
    the mean and sample deviation of the previous ``trend_periods`` rows.  Zero or NULL
    deviation passes.  Only periods in the test range are reported: ``report_from`` ..
    ``report_to`` when given, else the last ``test_periods`` whole periods before the one
    that holds ``as_of``.  ``period_start`` is a timestamp for periods shorter than a day, else a date.
    """
    upper = sigma_threshold_upper if sigma_threshold_upper is not None else sigma_threshold
    lower = sigma_threshold_lower if sigma_threshold_lower is not None else -sigma_threshold
    start_of = D.truncate if period in ("hour", "minute", "second") else D.truncate_date
    p = start_of(col(date_column), period).alias("period_start")
    sums = df.groupBy(*group_by, p).agg(F.sum(col(column)).alias("_sum"))
    metric = log_natural("_sum") if take_logs else F.col("_sum").cast("double")
    # The window runs over per-period sums (one row per period and group), not raw rows.
    w = Window.partitionBy(*group_by).orderBy("period_start") if group_by else \
        Window.partitionBy(F.lit(0)).orderBy("period_start")
    m = sums.withColumn("_v", metric)
    if take_diffs:
        m = m.withColumn("metric", F.col("_v") - F.lag("_v", lookback_periods).over(w))
    else:
        m = m.withColumn("metric", F.col("_v"))
    trend = w.rowsBetween(-trend_periods, -1)
    m = (m.withColumn("_mean", F.avg("metric").over(trend))
         .withColumn("_sd", F.stddev_samp("metric").over(trend)))
    z = F.when(F.col("_sd") > 0, (F.col("metric") - F.col("_mean")) / F.col("_sd"))
    m = m.withColumn("z", z)
    if report_from is not None:
        m = m.where(F.col("period_start") >= D.lit_date(report_from))
    if report_to is not None:
        m = m.where(F.col("period_start") <= D.lit_date(report_to))
    if report_from is None and as_of is not None:
        current = D.truncate(D.lit_ts(as_of), period)
        m = m.where((F.col("period_start") >= _minus(current, period, test_periods)) & (F.col("period_start") < current))
    return m.where((F.col("z") > upper) | (F.col("z") < lower)).select(
        *group_by, "period_start", "metric", "z")
