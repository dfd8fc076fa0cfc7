"""Operators and checks on small hand-built rows, including NULLs, repeats and empty input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.checks import aggregates as A
from vitrine.checks import reconcile as X
from vitrine.checks import series as S
from vitrine.functions import numeric, urls
from vitrine.operators import reshape
from vitrine.operators.graph import connected_components
from vitrine.operators.ordered import with_previous


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_deduplicate_keeps_first_per_key(spark):
    df = spark.createDataFrame([(1, "play", 1), (1, "play", 2), (2, "stop", 1), (2, "stop", None)],
                               "user_id int, event string, version int")
    out = reshape.deduplicate(df, ["user_id"], [F.col("version").desc_nulls_last()])
    assert rows(out) == [(1, "play", 2), (2, "stop", 1)]


def test_union_relations_fills_missing_columns_and_keeps_first_type(spark):
    a = spark.createDataFrame([(1, "a", "7")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(2, "blue", 3)], "id int, favorite_color string, favorite_number int")
    out = reshape.union_relations([a, b], names=["t1", "t2"])
    assert out.columns == ["_source_relation", "id", "name", "favorite_number", "favorite_color"]
    assert dict(out.dtypes)["favorite_number"] == "string"
    assert rows(out) == [("t1", 1, "a", "7", None), ("t2", 2, None, "3", "blue")]
    only = reshape.union_relations([a, b], include=["ID"], source_column_name=None)
    assert only.columns == ["id"]
    with pytest.raises(ValueError):
        reshape.union_relations([a, b], include=["id"], exclude=["name"])


def test_pivot_counts_with_zero_and_given_names(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue's"), ("M", "red"), ("L", None)], "size string, color string")
    out = reshape.pivot(df, ["size"], "color", ["red", "blue's"], names=["red", "blues"])
    assert out.columns == ["size", "red", "blues"]
    assert rows(out) == [("L", 0, 0), ("M", 1, 0), ("S", 1, 1)]


def test_unpivot_keeps_nulls_and_casts_booleans(spark):
    df = spark.createDataFrame([(1, True, "a"), (2, None, None)], "id int, flag boolean, seg string")
    out = reshape.unpivot(df, exclude=["id"])
    assert rows(out) == [(1, "flag", "true"), (1, "seg", "a"), (2, "flag", None), (2, "seg", None)]


def test_column_value_counts_and_series(spark):
    df = spark.createDataFrame([(c,) for c in "abcdef"] + [("g",)] * 5 + [(None,)], "field string")
    out = [tuple(r) for r in reshape.column_value_counts(df, "field").collect()]
    assert out[0] == ("g", 5) and out[1] == ("a", 1) and out[-1] == (None, 1)
    assert [r[0] for r in reshape.generate_series(spark, 3).collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        reshape.generate_series(spark, 0)


def test_safe_arithmetic_width_bucket_and_distance(spark):
    df = spark.createDataFrame([(1, None, 3, 6, 0), (None, None, None, 6, 2)], "a int, b int, c int, n int, d int")
    out = rows(df.select(numeric.safe_add("a", "b", "c"), numeric.safe_divide("n", "d")))
    assert out == [(0, 3.0), (4, None)]
    b = spark.createDataFrame([(190000.0,), (399999.99,), (400000.0,), (610000.0,), (None,)], "x double")
    got = [r[0] for r in b.select(numeric.width_bucket("x", 200000, 600000, 4)).collect()]
    assert got == [0, 2, 3, 5, None]
    p = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    mi, km = p.select(numeric.haversine_distance("a", "b", "c", "d"),
                      numeric.haversine_distance("a", "b", "c", "d", "km")).first()
    assert round(mi) == 267 and round(km) == 430
    with pytest.raises(ValueError):
        numeric.haversine_distance("a", "b", "c", "d", "ft")


def test_url_parts(spark):
    df = spark.createDataFrame([("https://www.example.com/a/b?id=7&x=1",), ("example.com",),
                                ("android-app://app.example/path/",), ("http://h.example?xid=9",),
                                ("https://h.example/p?id=",)], "u string")
    out = [tuple(r) for r in df.select(urls.url_host("u"), urls.url_path("u"), urls.url_parameter("u", "id")).collect()]
    assert out == [("www.example.com", "a/b", "7"), ("example.com", "example.com", None),
                   ("app.example", "/app.example/path/", None), ("h.example", "xid=9", "9"), ("h.example", "p", None)]


def test_aggregate_checks(spark):
    df = spark.createDataFrame([(i, i if i <= 5 else None, i if i <= 9 else None, "g") for i in range(1, 11)],
                               "i int, point_5 int, point_9 int, g string")
    assert A.not_null_proportion(df, "point_5", 0.5).count() == 0
    assert A.not_null_proportion(df, "point_5", 0.51).count() == 1
    assert rows(A.not_null_proportion(df, "point_9", 0.9, group_by=["g"])) == []
    assert A.at_least_one(df.where("i > 9"), "point_9").count() == 1
    const = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", None)], "g string, v int")
    assert rows(A.not_constant(const, "v", ["g"]).select("g")) == [("a",)]
    assert rows(A.stat_between(const, "v", "median", 1, 1.2, group_by=["g"]).select("g")) == [("b",)]
    casing = spark.createDataFrame([("Dutch",), ("dutch",), ("French",), (None,)], "c string")
    assert rows(A.consistent_casing(casing, "c")) == [("dutch", 2)]
    top = spark.createDataFrame([("x",), ("x",), ("y",), ("y",), (None,), (None,), (None,)], "d string")
    assert rows(A.most_common_value_in_set(top, "d", ["x"])) == []
    assert rows(A.most_common_value_in_set(top, "d", ["y"])) == [("x", 2)]


def test_reconcile_checks(spark):
    child = spark.createDataFrame([(1,), (2,), (4,), (4,), (None,)], "id int")
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    assert rows(X.relationships_where(child, "id", parent, "id")) == [(4,), (4,)]
    assert X.relationships_where(child, "id", parent, "id", from_condition="id <> 4").count() == 0
    diff = X.equality(child.distinct(), parent)
    assert rows(diff) == [(3, "b_minus_a"), (4, "a_minus_b"), (None, "a_minus_b")]
    card = X.cardinality_equality(child, "id", parent, "id")
    assert rows(card) == [(3, 1, "b_minus_a"), (4, 2, "a_minus_b"), (None, 1, "a_minus_b")]
    counts = X.equal_rowcount(child, parent)
    assert rows(counts.select("count_a", "count_b", "diff")) == [(5, 3, 2)]
    assert rows(X.fewer_rows_than(parent, child).select("score")) == [(0,)]


def test_sequence_and_range_checks(spark):
    seq = spark.createDataFrame([(2,), (4,), (6,), (8,), (10,)], "v int")
    assert S.sequential_values(seq, "v", 2).count() == 0
    assert S.sequential_values(seq.union(spark.createDataFrame([(6,)], "v int")), "v", 2).count() == 1
    rng = spark.createDataFrame([(1, dt.date(2020, 1, 1), dt.date(2020, 2, 1)), (1, dt.date(2020, 2, 1), dt.date(2020, 3, 1)),
                                 (1, dt.date(2020, 2, 15), dt.date(2020, 4, 1)), (2, dt.date(2020, 1, 1), None),
                                 (3, dt.date(2020, 1, 1), dt.date(2020, 1, 1))],
                                "sub int, f date, t date")
    out = rows(S.mutually_exclusive_ranges(rng, "f", "t", partition_by=["sub"]).select("sub", "f", "reason"))
    assert out == [(1, dt.date(2020, 2, 1), "overlap"), (2, dt.date(2020, 1, 1), "bounds"),
                   (3, dt.date(2020, 1, 1), "bounds")]
    zero = S.mutually_exclusive_ranges(rng.where("sub = 3"), "f", "t", zero_length_range_allowed=True)
    assert zero.count() == 0
    gaps = S.mutually_exclusive_ranges(rng.where("sub = 1"), "f", "t", partition_by=["sub"], gaps="not_allowed")
    assert rows(gaps.select("f", "reason")) == [(dt.date(2020, 2, 1), "gap")]


def test_global_previous_row_crosses_buckets(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    out = with_previous(df, ["k"], ["k"], buckets=7)
    got = {r.k: r.prev_k for r in out.collect()}
    assert got[0] is None and all(got[k] == k - 1 for k in range(1, 1000))


def test_connected_components_through_a_hub(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 8)], "node int")
    links = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (2, "b"), (5, "c"), (6, "d"), (6, None)],
                                  "node int, via string")
    got = {r.node: (r.group_id, r.group_size) for r in connected_components(nodes, links).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1), 7: (7, 1)}


def test_connected_components_converge_fast_on_a_chain(spark):
    n = 200
    nodes = spark.range(1, n + 1).select(F.col("id").cast("int").alias("node"))
    links = spark.range(1, n).selectExpr("cast(id as int) as node", "cast(id as string) as via").union(
        spark.range(1, n).selectExpr("cast(id + 1 as int) as node", "cast(id as string) as via"))
    got = connected_components(nodes, links).collect()
    assert len(got) == n and all(r.group_id == 1 and r.group_size == n for r in got)


def test_connected_components_broadcast_nothing(spark, monkeypatch):
    plans = []
    checkpoint = type(spark.range(1)).checkpoint

    def recorded(self, *args):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, *args)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", recorded)
    nodes = spark.range(1, 50).withColumnRenamed("id", "node")
    groups = connected_components(nodes, nodes.withColumn("via", F.col("node") % 7))
    assert groups.count() == 49 and groups.select("group_id").distinct().count() == 7
    plans.append(groups._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_listing_positions_choose_pages_and_reject_incomplete_listings(spark):
    from vitrine.sources import listing
    t = dt.datetime
    pages = spark.createDataFrame([
        (1, 0, t(2026, 1, 1, 1), 200, [5, 3]),
        (1, 1, t(2026, 1, 1, 2), 503, None),          # page 1 of listing 1 never succeeded
        (2, 1, t(2026, 1, 2, 1), 200, [9, 9, 4]),     # page order differs from row order
        (2, 0, t(2026, 1, 2, 1), 200, [7]),
        (2, 0, t(2026, 1, 2, 3), 200, [8, 1]),        # a later good fetch of the same page wins
        (2, 0, t(2026, 1, 2, 3), 200, [8, 1]),        # an exact repeat
        (2, 2, t(2026, 1, 2, 0), 429, None),          # a failed attempt next to the good one
        (2, 2, t(2026, 1, 2, 4), 200, [2]),
    ], "listing_id bigint, page_no bigint, fetched_at timestamp_ntz, http_status int, object_ids array<bigint>")
    got = sorted(tuple(r) for r in listing.listing_positions(pages).collect())
    assert got == [(2, 0, 8), (2, 1, 1), (2, 2, 9), (2, 3, 9), (2, 4, 4), (2, 5, 2)]
    assert [tuple(r) for r in listing.rejected_listings(pages).collect()] == [(1, 1, 1)]
    assert listing.failed_attempts(pages).count() == 2
    first = sorted(tuple(r) for r in listing.first_listed_ids(pages, n=3).collect())
    assert first == [(2, 0, 8), (2, 1, 1), (2, 2, 9)]
    kept = sorted(tuple(r) for r in listing.listing_positions(pages, reject_invalid=False, listing_id=1).collect())
    assert kept == [(1, 0, 5), (1, 1, 3)]
    changes = sorted(tuple(r) for r in listing.listing_changes(pages, 1, 2).collect())
    assert changes == [(1, "added"), (2, "added"), (3, "removed"), (4, "added"), (5, "removed"), (8, "added"),
                       (9, "added")]


def test_response_outcomes_and_record_parsing(spark):
    from vitrine.sources import responses
    t = dt.datetime(2026, 1, 1)
    # Bodies made up for the test: an old API shape, escaped and raw accents, a cut-off body.
    old_shape = '{"objectID": 7, "objectBeginDate": "1890", "galleryNumber": "12", "audioGuideId": 3, "title": "Caf\\u00e9"}'
    raw = '{"objectID": 7, "objectBeginDate": 1890, "GalleryNumber": "12", "title": "Café", "isHighlight": "true",' \
          ' "tags": [{"term": "Cats"}], "measurements": {"elementName": "Lone"}, "dimensions": 12.5}'
    rows = [(1, 1, 7, t, 200, old_shape), (2, 1, 7, t, 200, raw), (2, 1, 7, t, 200, raw),
            (3, 1, 8, t, 200, '{"objectID": 8, "title": "Cut'), (4, 1, 9, t, 404, '{"message": "Not Found"}'),
            (5, 1, 9, t, 503, "<html>busy</html>"), (6, 1, 9, t, None, None)]
    df = spark.createDataFrame(rows, "response_id bigint, run_id bigint, object_id bigint, requested_at timestamp_ntz,"
                                     " http_status int, body string")
    outcomes = {r.response_id: r.outcome for r in responses.with_outcome(responses.distinct_responses(df)).collect()}
    assert outcomes == {1: "ok", 2: "ok", 3: "invalid_body", 4: "not_found", 5: "http_error", 6: "transport_error"}
    recs = {r.response_id: r for r in responses.parsed_ok_records(df).collect()}
    assert sorted(recs) == [1, 2]
    a, b = recs[1], recs[2]
    assert (a.objectBeginDate, b.objectBeginDate) == (1890, 1890)
    assert a.GalleryNumber is None and b.GalleryNumber == "12"
    assert a.title == b.title == "Café"
    assert b.isHighlight is None
    assert b.dimensions == "12.5"
    assert json_loads(b.tags) == [{"term": "Cats"}] and json_loads(b.measurements) == {"elementName": "Lone"}


def json_loads(text):
    import json
    return json.loads(text)


def test_distinct_sketch_exact_for_small_groups(spark):
    from vitrine.operators.sketches import approx_distinct
    sizes = [1, 2, 10, 500, 999, 1000, 1500, 20000]
    g = spark.createDataFrame([(s,) for s in sizes], "g int")
    df = g.select("g", F.explode(F.sequence(F.lit(1), F.col("g"))).alias("i")).select(
        "g", F.concat(F.lit("c"), (F.col("i") * 7919 + F.col("g")).cast("string")).alias("cid"))
    est = {r.g: r.est for r in approx_distinct(df.union(df), ["g"], "cid", "est").collect()}
    for s in sizes:
        if s < 1000:
            assert est[s] == s
        else:
            assert abs(est[s] - s) <= 0.05 * s


def test_completeness_exclusion_casing_summary_and_clock(spark):
    from vitrine.functions import dates as D
    days = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 2, 5, 8)], "d date")
    missing = [r[0] for r in S.data_for_every_n_datepart(days, "d").collect()]
    assert sorted(missing) == [dt.date(2024, 1, 3), dt.date(2024, 1, 4), dt.date(2024, 1, 6), dt.date(2024, 1, 7)]
    weekdays = S.data_for_every_n_datepart(days, "d", exclusion_condition="dayofweek(period_start) NOT IN (1, 7)")
    assert sorted(r[0] for r in weekdays.collect()) == [dt.date(2024, 1, 3), dt.date(2024, 1, 4)]
    cult = spark.createDataFrame([("Dutch",), (None,)], "c string")
    assert A.consistent_casing(cult, "c", display_inconsistent_columns=False).count() == 1
    assert A.consistent_casing(cult.where("c is not null"), "c", display_inconsistent_columns=False).count() == 0
    r = spark.range(1).select(D.now(as_of="2021-06-07 14:35:20").alias("n"),
                              D.today(as_of="2021-06-07 05:00:00").alias("t")).first()
    assert r.n == dt.datetime(2021, 6, 7, 7, 35, 20) and r.t == dt.date(2021, 6, 6)


def test_full_refresh_keeps_the_table_definition(spark, tmp_path):
    from vitrine.sources import sinks
    spark.sql("CREATE DATABASE IF NOT EXISTS refresh_test")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "departmentId bigint, departmentName string")
    out = sinks.full_refresh(first, table="refresh_test.departments")
    assert out.count() == 2
    second = spark.createDataFrame([("c", 3)], "DEPARTMENTNAME string, departmentid int")
    out = sinks.full_refresh(second, table="refresh_test.departments")
    assert out.columns == ["departmentId", "departmentName"] and dict(out.dtypes)["departmentId"] == "bigint"
    assert [tuple(r) for r in out.collect()] == [(3, "c")]
    with pytest.raises(sinks.SchemaMismatch):
        sinks.full_refresh(spark.createDataFrame([(1,)], "departmentId bigint"), table="refresh_test.departments")
    assert [tuple(r) for r in spark.table("refresh_test.departments").collect()] == [(3, "c")]
    path = str(tmp_path / "t")
    sinks.full_refresh(first, path=path)
    assert sorted(tuple(r) for r in sinks.full_refresh(second, path=path).collect()) == [(3, "c")]


def test_records_from_landed_json_files(spark, tmp_path):
    from vitrine.sources import responses
    from vitrine.schemas import OBJECT_COLUMNS
    # Records made up for the test, one JSON object per line as landed by a fetch.
    lines = ['{"objectID": 1, "title": "A", "isHighlight": true, "tags": [{"term": "x"}], "objectBeginDate": "1900"}',
             '{"objectID": 2, "title": "B", "extra": 1}']
    (tmp_path / "landed.json").write_text("\n".join(lines) + "\n")
    out = responses.records_from_json_files(spark, str(tmp_path / "landed.json"))
    assert out.columns == OBJECT_COLUMNS
    rows_ = {r.objectID: r for r in out.collect()}
    assert rows_[1].isHighlight is True and rows_[1].objectBeginDate == 1900
    assert json_loads(rows_[1].tags) == [{"term": "x"}] and rows_[2].title == "B"


def test_declared_checks(spark, small_dir):
    from vitrine.checks.declared import failing_rows, run_declared
    objects = spark.read.parquet(f"{small_dir}/objects.parquet")
    specs = [
        {"check": "not_null", "column": "objectID"},
        {"check": "unique", "column": "objectID", "severity": "warn"},
        {"check": "accepted_values", "column": "classification", "values": ["Prints", "Drawings"],
         "where": "department = 'Works on Paper'", "error_if": ">100000"},
        {"check": "values_between", "column": "objectBeginDate", "min_value": -5000, "max_value": 2100},
        {"check": "statistic_between", "column": "objectBeginDate", "statistic": "mean", "min_value": 1400,
         "max_value": 1900, "group_by": ["classification"], "name": "begin_year_mean"},
    ]
    report = [tuple(r) for r in run_declared(objects, specs).collect()]
    names = [r[0] for r in report]
    assert names == ["not_null_objectID", "unique_objectID", "accepted_values_classification",
                     "values_between_objectBeginDate", "begin_year_mean"]
    by = {r[0]: r for r in report}
    assert by["not_null_objectID"][1:] == (0, "pass")
    dup = objects.groupBy("objectID").count().where("count > 1").count()
    assert by["unique_objectID"][1:] == (dup, "warn" if dup else "pass")
    wop = objects.where("department = 'Works on Paper'")
    bad = wop.where("classification IS NULL OR classification NOT IN ('Prints', 'Drawings')").count()
    assert by["accepted_values_classification"][1] == bad
    assert by["accepted_values_classification"][2] == ("warn" if bad else "pass")
    assert failing_rows(objects, specs)["accepted_values_classification"].count() == bad
    with pytest.raises(ValueError):
        run_declared(objects, [{"check": "no_such_check", "column": "x"}])


def test_recency_checks(spark):
    df = spark.createDataFrame([("a", dt.datetime(2024, 1, 30)), ("b", dt.datetime(2023, 12, 1)), ("c", None)],
                               "g string, ts timestamp_ntz")
    stale = S.recency(df, "ts", "day", 7, "2024-01-31 00:00:00", group_by=["g"])
    assert [r.g for r in stale.collect()] == ["b"]
    assert S.recency(df.where("g = 'a'"), "ts", "day", 7, "2024-01-31 00:00:00").count() == 0
    assert S.recency(df.limit(0), "ts", "day", 7, "2024-01-31 00:00:00").count() == 0
    assert S.recent_data(df.limit(0), "ts", "day", 1, "2024-01-31 00:00:00").count() == 1
    future = spark.createDataFrame([(dt.datetime(2025, 1, 1),)], "ts timestamp_ntz")
    assert S.recent_data(future, "ts", "day", 1, "2024-01-31 00:00:00").count() == 1
