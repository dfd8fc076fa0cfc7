"""Parsing, latest-record and upsert jobs against a plain-Python statement of the rules."""

import pandas as pd
import pytest

from vitrine.plans import ingest
from vitrine.schemas import OBJECT_COLUMNS

from tests.reference_records import comparable, normalise_spark_record, ok_records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, small_dir, odd_dir):
    return small_dir if request.param == "sf0.01" else odd_dir


def _check_records(spark_rows, expected):
    assert len(spark_rows) == len(expected)
    for row in spark_rows:
        rid = row["response_id"]
        assert rid in expected, rid
        run_id, _, requested_at, rec = expected[rid]
        assert row["run_id"] == run_id
        got = normalise_spark_record(row)
        assert comparable(got, rec) == rec, rid


def test_parse_object_responses(spark, base):
    rows = [r.asDict() for r in ingest.parse_object_responses(spark, base).collect()]
    _check_records(rows, ok_records(base))


def test_latest_object_records(spark, base):
    expected = ok_records(base)
    best = {}
    for rid, (run_id, oid, ts, rec) in expected.items():
        key = (pd.Timestamp(ts), rid)
        if oid not in best or key > best[oid][0]:
            best[oid] = (key, rid)
    rows = [r.asDict() for r in ingest.latest_object_records(spark, base).collect()]
    assert sorted(r["response_id"] for r in rows) == sorted(rid for _, rid in best.values())
    _check_records(rows, {rid: expected[rid] for _, rid in best.values()})


def test_objects_full_refresh_replaces_contents(spark, base, tmp_path):
    target = str(tmp_path / "objects")
    first = ingest.objects_full_refresh(spark, base, run_id=1, target=target)
    assert first.columns == OBJECT_COLUMNS
    n_first = first.count()
    second = ingest.objects_full_refresh(spark, base, target=target)
    expected = ok_records(base)
    latest_run = max(r[0] for r in expected.values())
    assert second.count() == sum(1 for r in expected.values() if r[0] == latest_run)
    assert n_first == sum(1 for r in expected.values() if r[0] == 1)


def test_upsert_objects_is_idempotent_and_prefers_new_records(spark, base, tmp_path):
    target = str(tmp_path / "current")
    once = ingest.upsert_objects(spark, base, target=target)
    rows_once = sorted(tuple(r) for r in once.collect())
    twice = ingest.upsert_objects(spark, base, target=target)
    assert sorted(tuple(r) for r in twice.collect()) == rows_once
    ids = [r[0] for r in rows_once]
    assert len(ids) == len(set(ids))
    objects = pd.read_parquet(f"{base}/objects.parquet")
    fetched = {r[1] for r in ok_records(base).values()}
    assert set(ids) == set(objects.objectID.dropna().astype(int)) | fetched
