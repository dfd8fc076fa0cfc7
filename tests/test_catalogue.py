"""Catalogue jobs against plain-Python versions of their rules."""

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from vitrine.plans import catalogue, quality
from vitrine.schemas import OBJECT_COLUMNS, OBJECT_FIELDS, NESTED_JSON_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, small_dir, odd_dir):
    return small_dir if request.param == "sf0.01" else odd_dir


def objects(base):
    return pd.read_parquet(f"{base}/objects.parquet")


def metadata_ts(text):
    if text is None:
        return None
    t = text.strip()
    for pattern, fmt in ((r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$", None),
                         (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$", None),
                         (r"^\d{2}/\d{2}/\d{4}$", "%m/%d/%Y")):
        if re.match(pattern, t):
            try:
                if fmt:
                    return dt.datetime.strptime(t, fmt)
                return dt.datetime.fromisoformat(t.replace("Z", "").replace("T", " "))
            except ValueError:
                return None
    return None


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v


def test_dedupe_object_versions_keeps_latest_version(spark, base):
    got = catalogue.dedupe_object_versions(spark, base).toPandas()
    raw = objects(base)
    assert list(got.columns) == OBJECT_COLUMNS
    assert got.objectID.is_unique
    assert set(got.objectID) == set(raw.objectID)
    best = {}
    for oid, text in zip(raw.objectID, raw.metadataDate):
        ts = metadata_ts(_none(text))
        if oid not in best or (ts is not None and (best[oid] is None or ts > best[oid])):
            best[oid] = ts if oid not in best or ts is not None else best[oid]
    for oid, text in zip(got.objectID, got.metadataDate):
        assert metadata_ts(_none(text)) == best[oid], oid


def norm_name(s):
    return None if s is None else re.sub(r"\s+", " ", s).strip().lower()


def test_department_reconciliation(spark, base):
    got = {(None if pd.isna(r.department_id) else int(r.department_id)): int(r.objects)
           for r in catalogue.department_reconciliation(spark, base).toPandas().itertuples()}
    raw = objects(base)
    deps = pd.read_parquet(f"{base}/departments.parquet").dropna().drop_duplicates()
    by_norm = {norm_name(n): int(i) for i, n in zip(deps.departmentId, deps.displayName)}
    latest = {}
    for r in raw.itertuples():
        key = (metadata_ts(_none(r.metadataDate)) or dt.datetime.min,)
        dep = _none(r.department)
        cand = (key, "" if dep is None else dep)
        if r.objectID not in latest or key > latest[r.objectID][0] or (
                key == latest[r.objectID][0] and dep is not None and
                (latest[r.objectID][2] is None or dep < latest[r.objectID][2])):
            latest[r.objectID] = (key, cand, dep)
    expected = Counter()
    for oid, (_, _, dep) in latest.items():
        expected[by_norm.get(norm_name(dep))] += 1
    for dep_id in by_norm.values():
        expected.setdefault(dep_id, 0)
    expected.setdefault(None, 0)
    assert got == dict(expected)


def test_related_object_groups_match_union_find(spark, base):
    got = catalogue.related_object_groups(spark, base).toPandas()
    raw = objects(base)
    parent = {int(o): int(o) for o in raw.objectID}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for oid, text in zip(raw.objectID, raw.constituents):
        try:
            arr = json.loads(text) if text is not None else None
        except ValueError:
            arr = None
        if not isinstance(arr, list):
            continue
        for e in arr:
            if isinstance(e, dict) and e.get("constituentID") is not None:
                cid = str(e["constituentID"])
                if cid in owner:
                    a, b = find(int(oid)), find(owner[cid])
                    parent[max(a, b)] = min(a, b)
                else:
                    owner[cid] = int(oid)
    groups = defaultdict(list)
    for o in parent:
        groups[find(o)].append(o)
    expected = {o: (min(m), len(m)) for m in groups.values() for o in m}
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert (r.group_id, r.group_size) == expected[r.object_id]


def url_parts(u):
    h = u
    for p in ("android-app://", "http://", "https://"):
        h = h.replace(p, "")
    host = h.split("/")[0].split("?")[0]
    p = u.replace("http://", "").replace("https://", "")
    if "/" in p:
        rest = p.split("/", 1)[1]
    elif "?" in p:
        rest = p.split("?", 1)[1]
    else:
        rest = p
    path = rest.split("?")[0]
    i = u.find("id=")
    pid = u[i + 3:].split("&")[0] if i >= 0 else None
    return host, path, pid or None


def test_object_url_parts(spark, base):
    got = catalogue.object_url_parts(spark, base).toPandas()
    raw = objects(base)
    urls = set(raw.objectURL.dropna())
    assert set(got.object_url) == urls and got.object_url.is_unique
    for r in got.itertuples():
        assert (r.url_host, r.url_path, _none(r.url_id)) == url_parts(r.object_url), r.object_url


def test_periods_since_update(spark, base):
    from vitrine.plans import calendar_jobs
    got = calendar_jobs.periods_since_update(spark, base).toPandas()
    raw = objects(base)
    assert len(got) == len(raw)
    as_of = dt.datetime(2026, 7, 1)
    expected = Counter()
    for oid, text in zip(raw.objectID, raw.metadataDate):
        ts = metadata_ts(_none(text))
        if ts is None:
            expected[(oid, None, None, None, None)] += 1
            continue
        days = (as_of.date() - ts.date()).days
        months = (as_of.year * 12 + as_of.month) - (ts.year * 12 + ts.month)
        rounded = dt.datetime.combine((ts + dt.timedelta(hours=12)).date(), dt.time())
        expected[(oid, ts, days, months, rounded)] += 1
    seen = Counter()
    for r in got.itertuples():
        ts = None if pd.isna(r.metadata_ts) else r.metadata_ts.to_pydatetime()
        seen[(r.objectID, ts, None if pd.isna(r.days_since) else int(r.days_since),
              None if pd.isna(r.months_since) else int(r.months_since),
              None if pd.isna(r.rounded_day) else r.rounded_day.to_pydatetime())] += 1
    assert seen == expected


class Pairs(list):
    """A JSON object kept as its ordered (key, value) pairs."""


def json_kind(v):
    if isinstance(v, Pairs):
        return "object"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_schema_drift_audit(spark, base):
    got = {(r.rule, _none(r.column_name)): int(r.failures)
           for r in quality.schema_drift_audit(spark, base).toPandas().itertuples()}
    resp = pd.read_parquet(f"{base}/api_responses.parquet").drop_duplicates("response_id")
    declared = {n.lower(): (i, n, "json_array" if n in NESTED_JSON_COLUMNS else t)
                for i, (n, t) in enumerate(OBJECT_FIELDS)}
    accepted = {"bigint": {"integer"}, "boolean": {"boolean"}, "string": {"string"}, "json_array": {"array"}}
    counts = Counter()
    for r in resp.itertuples():
        if r.http_status != 200 or r.body is None:
            continue
        try:
            pairs = json.loads(r.body, object_pairs_hook=Pairs)
        except ValueError:
            continue
        if not isinstance(pairs, Pairs):
            continue
        keys = [k for k, _ in pairs]
        folded = {k.lower() for k in keys}
        for name_l, (_, name, _) in declared.items():
            if name_l not in folded:
                counts[("missing_column", name)] += 1
        for k in sorted({k for k in keys if k.lower() not in declared}):
            counts[("extra_column", k)] += 1
        pos = [declared[k.lower()][0] for k in keys if k.lower() in declared]
        if pos != sorted(pos):
            counts[("order", None)] += 1
        if len(keys) != len(declared):
            counts[("column_count", None)] += 1
        bad = set()
        for k, v in pairs:
            if k.lower() in declared:
                _, name, t = declared[k.lower()]
                kind = json_kind(v)
                if kind != "null" and kind not in accepted[t]:
                    bad.add(name)
        for name in bad:
            counts[("type", name)] += 1
    assert got == dict(counts)


def test_approx_distinct_constituents_within_bounds(spark, base):
    got = {r.department: r.approx_constituents
           for r in catalogue.approx_distinct_constituents(spark, base).collect()}
    raw = objects(base)
    exact = defaultdict(set)
    for dep, text in zip(raw.department, raw.constituents):
        try:
            arr = json.loads(text) if text is not None else None
        except ValueError:
            arr = None
        if isinstance(arr, list):
            for e in arr:
                if isinstance(e, dict) and e.get("constituentID") is not None:
                    exact[_none(dep)].add(str(e["constituentID"]))
    assert set(got) == set(exact)
    for dep, ids in exact.items():
        n = len(ids)
        if n < 1000:
            assert got[dep] == n, dep
        else:
            assert abs(got[dep] - n) <= 0.05 * n, dep


def test_approx_latency_quantiles_rank_error(spark, base):
    got = catalogue.approx_latency_quantiles(spark, base).toPandas()
    resp = pd.read_parquet(f"{base}/api_responses.parquet").drop_duplicates("response_id")
    resp = resp[resp.latency_ms.notna()]
    for r in got.itertuples():
        vals = sorted(resp[resp.run_id == r.run_id].latency_ms.astype(int))
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.q50), (0.95, r.q95), (0.99, r.q99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r.run_id, q)


def test_reshaping_laws(spark, base):
    raw = objects(base)
    blank = catalogue.blank_strings_to_null(spark, base).toPandas()
    assert list(blank.columns) == OBJECT_COLUMNS and len(blank) == len(raw)
    for name, kind in OBJECT_FIELDS:
        if kind == "string":
            assert blank[name].isna().sum() == raw[name].isna().sum() + (raw[name] == "").sum()
    kept = catalogue.objects_except_columns(spark, base)
    assert len(kept.columns) == 48 and kept.count() == len(raw)
    assert not {"state", "county", "region", "subregion", "locale", "locus", "excavation", "river",
                "linkResource"} & set(kept.columns)
    flags = catalogue.unpivot_object_flags(spark, base)
    assert flags.count() == 3 * len(raw)


def test_department_catalogue_summary(spark, base):
    from tests.reference_records import ok_records
    got = {r.department: r for r in catalogue.department_catalogue_summary(spark, base).collect()}
    best = {}
    for rid, (run_id, oid, ts, rec) in ok_records(base).items():
        key = (pd.Timestamp(ts), rid)
        if oid not in best or key > best[oid][0]:
            best[oid] = (key, rec)
    groups = defaultdict(list)
    for _, rec in best.values():
        dep = rec["department"]
        groups[None if dep is None else dep.strip(" ")].append(rec)
    assert set(got) == set(groups)
    for dep, recs in groups.items():
        r = got[dep]
        assert r.objects == len(recs)
        assert r.public_domain_share == pytest.approx(sum(1 for x in recs if x["isPublicDomain"] is True) / len(recs))
        assert r.highlights == sum(1 for x in recs if x["isHighlight"] is True)
        assert r.with_image == sum(1 for x in recs if x["primaryImage"] not in (None, ""))


def test_check_department_rowcounts(spark, base):
    from tests.reference_records import ok_records
    got = {r.department: (r.count_a, r.count_b, r.diff)
           for r in quality.check_department_rowcounts(spark, base).collect()}
    best = {}
    for rid, (run_id, oid, ts, rec) in ok_records(base).items():
        key = (pd.Timestamp(ts), rid)
        if oid not in best or key > best[oid][0]:
            best[oid] = (key, rec["department"])
    a = Counter(_none(d) for d in objects(base).department)
    b = Counter(d for _, d in best.values())
    expected = {d: (a.get(d, 0), b.get(d, 0), abs(a.get(d, 0) - b.get(d, 0))) for d in set(a) | set(b)}
    assert got == expected


def test_object_version_history(spark, base):
    got = catalogue.object_version_history(spark, base).toPandas()
    raw = objects(base)
    distinct_rows = raw.astype(object).where(raw.notna(), None).drop_duplicates()
    assert len(got) == len(distinct_rows)
    for oid, grp in got.groupby("objectID"):
        grp = grp.sort_values("version_no")
        assert list(grp.version_no) == list(range(1, len(grp) + 1))
        assert grp.is_current.sum() == 1 and bool(grp.is_current.iloc[-1])
        nxt = list(grp.valid_from.iloc[1:]) + [None]
        for a, b in zip(grp.valid_to, nxt):
            assert (pd.isna(a) and pd.isna(b)) or a == b


def test_union_tables_by_pattern_keeps_every_row(spark, base):
    from tests.reference_records import ok_records
    out = catalogue.union_tables_by_pattern(spark, base)
    counts = {r[0]: r[1] for r in out.groupBy("_source_relation").count().collect()}
    assert counts == {"objects": len(objects(base)),
                      "latest_objects": len({oid for _, oid, _, _ in ok_records(base).values()})}
    assert out.columns == ["_source_relation", *OBJECT_COLUMNS]


def test_object_distances_measure_every_move_once(spark, tmp_path):
    # Made-up moves: one place, across the date line and back, opposite points, a missing coordinate.
    places = {1: (10.0, 20.0, 10.0, 20.0), 2: (0.0, 179.5, 0.0, -179.5), 3: (0.0, -179.5, 0.0, 179.5),
              4: (37.3, 12.1, -37.3, -167.9), 5: (None, 20.0, 10.0, 20.0), 6: (10.0, 20.0, 10.0, None)}
    moves = [(i, 100 + i, *p) for i, p in places.items()]
    spark.createDataFrame([*moves, moves[1], moves[4]], "move_id long, object_id long, from_latitude double, from_longitude double, "
                          "to_latitude double, to_longitude double").write.parquet(f"{tmp_path}/object_moves.parquet")
    found = catalogue.object_distances(spark, str(tmp_path))
    assert found.columns == ["move_id", "object_id", "distance_mi", "distance_km"]
    rows = {r.move_id: r for r in found.collect()}
    assert found.count() == 6 and all(r.object_id == 100 + i for i, r in rows.items())
    degree = math.pi * 3961 / 180
    assert [rows[i].distance_mi for i in (1, 2, 3, 4)] == pytest.approx([0, degree, degree, 180 * degree])
    assert all(rows[i].distance_km == pytest.approx(rows[i].distance_mi * 1.60934) for i in (1, 2, 3, 4))
    assert all(rows[i].distance_mi is None and rows[i].distance_km is None for i in (5, 6))
