"""Inputs that must not lose data or stop a job, on small hand-built rows."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from vitrine.checks import series
from vitrine.operators import calendars, reshape, sketches
from vitrine.plans import catalogue, ingest
from vitrine.session import new_run_dir
from vitrine.schemas import API_RESPONSES_SCHEMA
from vitrine.streaming import responses as streaming


def test_small_groups_are_counted_exactly(spark):
    df = spark.range(200 * 950).select((F.col("id") % 200).alias("g"), "id")
    assert sketches.approx_distinct(df, ["g"], "id", "n").where("n <> 950").count() == 0


def test_one_day_has_no_missing_period(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 1),)], "d date")
    assert series.data_for_every_n_datepart(df, "d").count() == 0


@pytest.mark.parametrize("pattern, firsts", [((4, 5, 4), [1, 5, 10]), ((4, 4, 5), [1, 5, 9]), ((5, 4, 4), [1, 6, 10])])
def test_period_patterns(spark, pattern, firsts):
    weeks = spark.range(1, 54).select(F.col("id").cast("int").alias("fiscal_week_of_year"), *(
        F.lit(None).cast("date").alias(c) for c in ("date_day", "week_start_date", "week_end_date")), F.lit(2026).alias("fiscal_year_number"))
    got = calendars.fiscal_periods(weeks, pattern).collect()
    begins = [r.fiscal_week_of_year for r in got if r.fiscal_week_of_period == 1]
    assert begins == [13 * q + w for q in range(4) for w in firsts]
    assert got[-1].fiscal_period_number == 12 and got[-1].fiscal_quarter_number == 4


def test_upsert_stream_survives_a_batch_without_ok_responses(spark):
    log, work = new_run_dir(spark, "log"), new_run_dir(spark, "upsert")
    when = dt.datetime(2026, 1, 1)
    bad = [(1, 1, 7, when, when, 404, 5, '{"message": "none"}', None)]
    good = [(2, 1, 7, when, when, 200, 5, '{"objectID": 7, "title": "vase"}', None)]
    for expected, rows_ in ((0, bad), (1, good)):
        spark.createDataFrame(rows_, API_RESPONSES_SCHEMA).write.mode("append").parquet(log)
        query = streaming.start_upsert_stream(streaming.response_stream(spark, log), f"{work}/current", f"{work}/checkpoint")
        query.awaitTermination()
        assert streaming.current_records(spark, f"{work}/current").count() == expected


def test_only_the_range_that_reaches_into_the_next_overlaps(spark):
    ranges = spark.createDataFrame([(1, 5, 1), (1, 3, 1), (7, 9, 1), (None, 8, 1), (9, None, 1)], "a int, b int, g int")
    for groups in ([], ["g"]):
        found = series.mutually_exclusive_ranges(ranges, "a", "b", partition_by=groups).collect()
        assert sorted((r.reason, r.a or 0, r.b or 0) for r in found) == [("bounds", 0, 8), ("bounds", 9, 0), ("overlap", 1, 3)]


@pytest.mark.parametrize("period, step", [("hour", dt.timedelta(hours=1)), ("week", dt.timedelta(weeks=1))])
def test_moving_deviations_count_in_their_own_period(spark, period, step):
    first = dt.datetime(2026, 3, 2)
    # One jump outside the test range, one in it, one in the period that is not over yet.
    values = [(first + i * step, 900 if i in (10, 20, 30) else 10 + i % 2) for i in range(31)]
    frame = spark.createDataFrame(values, "at timestamp_ntz, n int")
    found = series.within_n_moving_stdevs(frame, "n", "at", period=period, test_periods=12, take_diffs=False, take_logs=False,
                                          as_of=first + 30.5 * step).collect()
    when = first + 20 * step
    assert [r.period_start for r in found] == [when if period == "hour" else when.date()]


def test_flags_of_responses_are_told_before_copies_are_removed(spark, tiny_dir):
    for job in (ingest.fetch_outcomes, ingest.fetch_rejects, ingest.unknown_keys_per_run, catalogue.fetch_run_report):
        plan = job(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert not re.search(r"Aggregate \[[^\]]*body", plan), job.__name__
