"""Calendar expressions and tables on known dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.functions import dates as D
from vitrine.operators import calendars


def one(spark, **cols):
    return spark.range(1).select(*[v.alias(k) for k, v in cols.items()]).first()


def test_week_bounds_and_numbers(spark):
    d = F.lit("2020-11-29").cast("date")
    r = one(spark, ws=D.week_start(d), we=D.week_end(d), wk=D.week_of_year(d), iws=D.iso_week_start(d),
            iwe=D.iso_week_end(d), iwk=D.iso_week_of_year(d), dow=D.day_of_week_iso(d),
            dows=D.day_of_week_sunday(d), doy=F.dayofyear(d), name=D.day_name(d, False))
    assert (r.ws, r.we, r.wk) == (dt.date(2020, 11, 29), dt.date(2020, 12, 5), 48)
    assert (r.iws, r.iwe, r.iwk) == (dt.date(2020, 11, 23), dt.date(2020, 11, 29), 48)
    assert (r.dow, r.dows, r.doy, r.name) == (7, 1, 334, "Sunday")
    d2 = F.lit("2020-12-01").cast("date")
    r2 = one(spark, wk=D.week_of_year(d2), iwk=D.iso_week_of_year(d2))
    assert (r2.wk, r2.iwk) == (48, 49)


def test_zone_epoch_and_rounding(spark):
    ts = F.lit("2021-06-07 14:35:20").cast("timestamp_ntz")
    r = one(spark, local=D.convert_timezone(ts, "America/Los_Angeles"), epoch=D.to_epoch_seconds(ts),
            back=D.from_epoch_seconds(F.lit(1623076520)), rnd=D.round_to_midnight(ts),
            rnd_local=D.round_to_midnight(D.convert_timezone(ts, "America/Los_Angeles")))
    assert r.local == dt.datetime(2021, 6, 7, 7, 35, 20)
    assert r.epoch == 1623076520.0
    assert r.back == dt.datetime(2021, 6, 7, 14, 35, 20)
    assert r.rnd == dt.datetime(2021, 6, 8) and r.rnd_local == dt.datetime(2021, 6, 7)


def test_metadata_time_formats(spark):
    rows = spark.createDataFrame([("2025-12-25T19:13:34.266Z",), ("2025-02-15 04:48:13",), ("06/13/2025",),
                                  ("13/45/2025",), ("n/a",), (None,)], "t string")
    got = [r.ts for r in rows.select(D.parse_metadata_ts("t").alias("ts")).collect()]
    assert got == [dt.datetime(2025, 12, 25, 19, 13, 34, 266000), dt.datetime(2025, 2, 15, 4, 48, 13),
                   dt.datetime(2025, 6, 13), None, None, None]


def test_date_spine_is_end_exclusive(spark):
    spine = calendars.date_spine(spark, "day", "2018-01-01", "2018-01-10").collect()
    assert [r.date_day for r in spine] == [dt.date(2018, 1, d) for d in range(1, 10)]


def test_date_dimension_has_35_attributes(spark):
    days = calendars.date_spine(spark, "day", "2020-11-29", "2020-11-30")
    dim = calendars.date_dimension(days)
    assert len(dim.columns) == 35
    r = dim.first()
    assert r.prior_year_over_year_date_day == dt.date(2019, 12, 1)
    assert (r.quarter_start_date, r.quarter_end_date) == (dt.date(2020, 10, 1), dt.date(2020, 12, 31))
    assert (r.year_start_date, r.year_end_date) == (dt.date(2020, 1, 1), dt.date(2020, 12, 31))
    assert (r.month_name, r.month_name_short, r.day_of_week_name_short) == ("November", "Nov", "Sun")


def test_fiscal_years_have_52_or_53_weeks_ending_near_december(spark):
    days = calendars.date_spine(spark, "day", "2014-01-01", "2024-01-01")
    fy = calendars.fiscal_year_dates(days)
    assert fy.count() == days.count()
    whole = fy.where("fiscal_year_start_date >= '2014-01-01' and fiscal_year_end_date < '2024-01-01'")
    per_year = whole.groupBy("fiscal_year_number", "fiscal_year_start_date", "fiscal_year_end_date").agg(
        F.count("*").alias("days"), F.max("fiscal_week_of_year").alias("weeks")).orderBy("fiscal_year_number").collect()
    assert per_year
    for y in per_year:
        assert y.days in (364, 371) and y.weeks == y.days // 7
        assert y.fiscal_year_end_date.weekday() == 6  # weeks start Monday, so years end on a Sunday
        month_end = dt.date(y.fiscal_year_number + 1, 12, 31)
        assert abs((y.fiscal_year_end_date - month_end).days) <= 3
    assert any(y.weeks == 53 for y in per_year)
    periods = calendars.fiscal_periods(fy)
    p = periods.where("fiscal_week_of_year = 53").select("fiscal_period_number", "fiscal_week_of_period",
                                                          "fiscal_quarter_number").distinct().collect()
    assert p and all((r.fiscal_period_number, r.fiscal_week_of_period, r.fiscal_quarter_number) == (12, 5, 4)
                     for r in p)
    weeks = {r.fiscal_week_of_year: (r.fiscal_period_number, r.fiscal_week_of_period)
             for r in periods.select("fiscal_week_of_year", "fiscal_period_number", "fiscal_week_of_period")
             .distinct().collect()}
    assert weeks[1] == (1, 1) and weeks[4] == (1, 4) and weeks[5] == (2, 1) and weeks[9] == (2, 5)
    assert weeks[10] == (3, 1) and weeks[13] == (3, 4) and weeks[14] == (4, 1)


def test_date_jobs_do_not_depend_on_the_session_time_zone(spark, small_dir):
    from vitrine.plans import calendar_jobs, quality
    jobs = [calendar_jobs.request_day_spine, calendar_jobs.request_date_parts, calendar_jobs.request_times_local,
            calendar_jobs.request_epoch_seconds, calendar_jobs.periods_since_update, calendar_jobs.date_dimension,
            quality.check_missing_request_days, quality.check_daily_request_anomalies, quality.check_recent_requests]
    utc = {fn.__name__: sorted(tuple(r) for r in fn(spark, small_dir).collect()) for fn in jobs}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for fn in jobs:
            assert sorted(tuple(r) for r in fn(spark, small_dir).collect()) == utc[fn.__name__], fn.__name__
        r = spark.range(1).select(D.periods_since(F.lit("2024-01-31 23:50:00"), "hour",
                                                  as_of="2024-02-01 00:10:00").alias("h")).first()
        assert r.h == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_date_dimension_job_against_python_dates(spark, small_dir):
    from vitrine.plans import calendar_jobs
    rows = calendar_jobs.date_dimension(spark, small_dir).collect()
    assert rows
    days = [r.date_day for r in rows]
    assert sorted(days) == [min(days) + dt.timedelta(i) for i in range(len(days))]
    for r in rows:
        d = r.date_day
        sunday = d - dt.timedelta((d.weekday() + 1) % 7)
        monday = d - dt.timedelta(d.weekday())
        q0 = dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
        q_end = (dt.date(d.year + (q0.month + 3 > 12), (q0.month + 2) % 12 + 1, 1) - dt.timedelta(1))
        m_end = (dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1) - dt.timedelta(1))
        assert (r.prior_date_day, r.next_date_day) == (d - dt.timedelta(1), d + dt.timedelta(1))
        assert r.prior_year_over_year_date_day == d - dt.timedelta(364)
        assert r.day_of_week == d.isoweekday() and r.day_of_week_name == d.strftime("%A")
        assert r.day_of_week_name_short == d.strftime("%a") and r.day_of_month == d.day
        assert r.day_of_year == d.timetuple().tm_yday
        assert (r.week_start_date, r.week_end_date) == (sunday, sunday + dt.timedelta(6))
        assert r.week_of_year == (d.timetuple().tm_yday - 1) // 7 + 1
        assert (r.iso_week_start_date, r.iso_week_end_date) == (monday, monday + dt.timedelta(6))
        assert r.iso_week_of_year == d.isocalendar()[1]
        assert (r.month_of_year, r.month_name, r.month_name_short) == (d.month, d.strftime("%B"), d.strftime("%b"))
        assert (r.month_start_date, r.month_end_date) == (d.replace(day=1), m_end)
        assert (r.quarter_of_year, r.quarter_start_date, r.quarter_end_date) == ((d.month - 1) // 3 + 1, q0, q_end)
        assert (r.year_number, r.year_start_date, r.year_end_date) == (d.year, dt.date(d.year, 1, 1),
                                                                        dt.date(d.year, 12, 31))


@pytest.mark.parametrize("month", [1, 6, 12])
@pytest.mark.parametrize("week_start", [1, 4, 7])
def test_fiscal_years_close_nearest_the_month_end(spark, month, week_start):
    days = calendars.date_spine(spark, "day", "2015-01-01", "2022-01-01")
    closings = set()
    for year in range(2013, 2024):
        end = (dt.date(year, month, 28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        near = [end + dt.timedelta(days=k) for k in range(-6, 7)]
        closings.add(min((d for d in near if (d + dt.timedelta(days=1)).isoweekday() == week_start), key=lambda d: abs((d - end).days)))
    for r in calendars.fiscal_year_dates(days, month, week_start).collect():
        assert r.fiscal_year_end_date == min(d for d in closings if d >= r.date_day)
        assert r.fiscal_year_start_date == max(d for d in closings if d < r.date_day) + dt.timedelta(days=1)
        assert r.week_start_date.isoweekday() == week_start and 0 <= (r.date_day - r.week_start_date).days < 7
        assert r.fiscal_week_of_year == (r.date_day - r.fiscal_year_start_date).days // 7 + 1


def test_fiscal_jobs_cover_each_request_day_once(spark, small_dir):
    from vitrine.plans import calendar_jobs
    spine = {r.date_day for r in calendar_jobs.request_day_spine(spark, small_dir).collect()}
    fy = calendar_jobs.fiscal_year_dates(spark, small_dir).collect()
    assert sorted(r.date_day for r in fy) == sorted(spine)
    for r in fy:
        assert r.fiscal_year_start_date <= r.date_day <= r.fiscal_year_end_date
        assert r.week_start_date <= r.date_day <= r.week_end_date and r.week_start_date.weekday() == 0
        assert 1 <= r.fiscal_week_of_year <= 53
    fp = calendar_jobs.fiscal_periods(spark, small_dir).collect()
    assert sorted(r.date_day for r in fp) == sorted(spine)
    assert all(1 <= r.fiscal_period_number <= 12 and 1 <= r.fiscal_week_of_period <= 5 for r in fp)
