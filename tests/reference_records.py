"""Plain-Python statement of the object-record rules, for brute-force comparison."""

from __future__ import annotations

import json
import re

import pandas as pd

from vitrine.schemas import NESTED_JSON_COLUMNS, OBJECT_FIELDS

_INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")


def parse_body(body):
    """The record dict of a body, or None when it is not a JSON object."""
    if body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    rec = {}
    for name, kind in OBJECT_FIELDS:
        v = obj.get(name)
        if v is None:
            rec[name] = None
        elif kind == "bigint":
            if isinstance(v, bool):
                rec[name] = None
            elif isinstance(v, int):
                rec[name] = v
            elif isinstance(v, str) and _INT_TEXT.match(v):
                rec[name] = int(v)
            else:
                rec[name] = None
        elif kind == "boolean":
            rec[name] = v if isinstance(v, bool) else None
        elif name in NESTED_JSON_COLUMNS:
            rec[name] = ("json", json.dumps(v, sort_keys=True)) if isinstance(v, (list, dict)) else v
        elif isinstance(v, str):
            rec[name] = v
        elif isinstance(v, bool):
            rec[name] = "true" if v else "false"
        elif isinstance(v, (int, float)):
            rec[name] = ("num", float(v))
        else:
            rec[name] = ("json", json.dumps(v, sort_keys=True))
    return rec


def normalise_spark_record(row: dict) -> dict:
    """Spark output in the same comparable form (JSON text parsed, numbers as floats)."""
    out = {}
    for name, kind in OBJECT_FIELDS:
        v = row[name]
        if v is not None and name in NESTED_JSON_COLUMNS:
            try:
                parsed = json.loads(v)
                v = ("json", json.dumps(parsed, sort_keys=True)) if isinstance(parsed, (list, dict)) else v
            except ValueError:
                pass
        out[name] = v
    return out


def comparable(rec: dict, like: dict) -> dict:
    """Map numeric-text values of ``rec`` to the ("num", x) form where ``like`` has it."""
    out = dict(rec)
    for k, v in like.items():
        if isinstance(v, tuple) and v[0] == "num" and isinstance(out.get(k), str):
            try:
                out[k] = ("num", float(out[k]))
            except ValueError:
                pass
    return out


def responses_frame(base_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{base_dir}/api_responses.parquet")


def ok_records(base_dir: str) -> dict[int, tuple]:
    """response_id -> (run_id, object_id, requested_at, record) for distinct OK responses."""
    df = responses_frame(base_dir).drop_duplicates("response_id")
    out = {}
    for r in df.itertuples(index=False):
        if r.http_status == 200:
            rec = parse_body(r.body)
            if rec is not None:
                out[int(r.response_id)] = (int(r.run_id), int(r.object_id), r.requested_at, rec)
    return out
