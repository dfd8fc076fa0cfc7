"""Versioned tables, the incremental refresh, published models, input errors and the listing stream."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from vitrine.functions.jsontext import is_one_json_value
from vitrine.plans import ingest
from vitrine.schemas import RAW_SCHEMAS
from vitrine.sources import versions
from vitrine.streaming import listings
from vitrine.tables import read_table


def test_versions_are_switched_when_complete(spark, tmp_path):
    table = str(tmp_path / "t")
    assert versions.current(spark, table) is None
    old = versions.publish(spark.range(3), table)
    failing = spark.range(5).select(F.raise_error(F.lit("made-up failure")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        versions.publish(failing, table)
    assert versions.current(spark, table).count() == 3
    versions.publish(spark.range(7), table)
    assert versions.current(spark, table).count() == 7
    assert old.count() == 3  # a reader that has begun keeps its version
    assert versions.published_versions(spark, table) == [1, 3]
    assert [p.rsplit("/", 1)[1] for p in versions.unused_versions(spark, table)] == ["version-1", "version-2"]


def listing_sets(pages):
    """Id set of each complete listing."""
    out = {}
    for listing_id in {p["listing_id"] for p in pages}:
        ids, complete = set(), True
        for page_no in {p["page_no"] for p in pages if p["listing_id"] == listing_id}:
            good = [p for p in pages if (p["listing_id"], p["page_no"]) == (listing_id, page_no)
                    and p["http_status"] == 200 and p["object_ids"] is not None]
            complete &= bool(good)
            last = max((p["fetched_at"] for p in good), default=None)
            ids |= {i for p in good if p["fetched_at"] == last for i in p["object_ids"] if i is not None}
        if complete:
            out[listing_id] = ids
    return out


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except (TypeError, ValueError):
        return False


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_incremental_refresh(spark, request, tmp_path, folder):
    base, target = request.getfixturevalue(folder), str(tmp_path / "objects")
    actions = {r.object_id: r.action for r in ingest.incremental_refresh_run(spark, base, target).collect()}
    sets = listing_sets([r.asDict() for r in read_table(spark, base, "listing_pages").collect()])
    listed = sets[max(sets)]
    ok = {r.object_id for r in read_table(spark, base, "api_responses").select("object_id", "http_status", "body").collect()
          if r.http_status == 200 and is_object(r.body)}
    loaded = {r.objectID for r in read_table(spark, base, "objects").select("objectID").collect()}
    told = lambda i: ("removed" if i not in listed else ("updated" if i in loaded else "added") if i in ok
                      else "kept" if i in loaded else "missing")
    assert actions == {i: told(i) for i in listed | loaded}
    first = versions.current(spark, target)
    assert first.count() == len(listed & (ok | loaded))
    ingest.incremental_refresh_run(spark, base, target)
    again = versions.current(spark, target)
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0


def test_refresh_without_complete_listing(spark, small_dir, tmp_path, monkeypatch):
    read = ingest.read_table
    failed = lambda s, base, name: (read(s, base, name).withColumn("http_status", F.lit(500)) if name == "listing_pages"
                                    else read(s, base, name))
    monkeypatch.setattr(ingest, "read_table", failed)
    assert ingest.incremental_refresh_run(spark, small_dir, str(tmp_path / "objects")).count() == 0
    assert versions.current(spark, str(tmp_path / "objects")) is None


# Deliberately malformed texts, made up for the test.
TEXTS = ['{"a": 1}', "[]", "1", '"x"', "null", " [1, 2] ", "", " ", "{} x", "[1] 2", "1, 2", "1] [2", "1} {", '1, "b": 2', "{'a': 1}",
         '{"a": 1', "[1]]", "x", '"a" "b"', "[null]", '{"a": {"b": [1, {"c": null}]}}', None]


def parsed(text):
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def test_one_json_value(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", is_one_json_value("t").alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == {t: None if t is None else parsed(t)[0] for t in TEXTS}


def input_errors(row):
    """(object id, column, problem, text) of one objects row."""
    for column in ("constituents", "measurements", "tags"):
        text = row[column]
        if text is None:
            continue
        valid, value = parsed(text)
        tell = lambda problem: (row["objectID"], column, problem, text)
        if not valid:
            yield tell("invalid_json")
        elif column == "constituents" and not isinstance(value, list):
            yield tell("not_an_array")
        elif column == "measurements" and isinstance(value, list):
            held = [e["elementMeasurements"] for e in value if isinstance(e, dict) and "elementMeasurements" in e]
            if any(not isinstance(m, dict) for m in held):
                yield tell("not_an_object")
            sizes = [m.get(k) for m in held if isinstance(m, dict) for k in ("Depth", "Height", "Width")]
            if any(isinstance(s, bool) or not isinstance(s, (int, float, type(None))) for s in sizes):
                yield tell("not_a_number")


def made_up_pages(rng):
    start = datetime(2026, 1, 1)
    pages = []
    for listing_id in range(1, 6):
        for page_no in range(3):
            for attempt in range(rng.choice([1, 1, 2])):
                ok = rng.random() < 0.8
                ids = [rng.choice([None, *range(page_no * 8, page_no * 8 + 8)]) for _ in range(6)] if ok else None
                pages.append((listing_id, page_no, start + timedelta(minutes=rng.randrange(3)), 200 if ok or attempt else 503, ids))
    return pages


def test_listing_changes_in_any_order_and_across_restarts(spark, tmp_path):
    rng = random.Random(2)
    names = RAW_SCHEMAS["listing_pages"].fieldNames()
    pages = made_up_pages(rng)
    sets = listing_sets([dict(zip(names, p)) for p in pages])
    assert 1 < len(sets) < 5
    expected, before = set(), set()
    for listing_id in sorted(sets):
        expected |= {(listing_id, i, "added") for i in sets[listing_id] - before} | {(listing_id, i, "removed") for i in before - sets[listing_id]}
        before = sets[listing_id]
    rng.shuffle(pages)
    log, run = str(tmp_path / "log"), str(tmp_path / "run")
    for part in range(0, len(pages), 6):  # every round starts the stream anew on what has arrived since
        spark.createDataFrame(pages[part:part + 6], RAW_SCHEMAS["listing_pages"]).coalesce(1).write.mode("append").parquet(log)
        stream = spark.readStream.schema(RAW_SCHEMAS["listing_pages"]).parquet(log)
        listings.start_change_stream(stream, run).awaitTermination()
    assert {tuple(r) for r in listings.reported_changes(spark, run).collect()} == expected


def test_listing_changes_of_the_tables(spark, small_dir):
    found = {tuple(r) for r in listings.stream_listing_changes(spark, small_dir).where("listing_id = 2").select("object_id", "change").collect()}
    assert found == {tuple(r) for r in ingest.listing_changes(spark, small_dir).collect()}
