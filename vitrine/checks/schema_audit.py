"""Auditing raw JSON records against a declared schema before a load.

Each record is parsed once into an ordered ``map<string, variant>``, which keeps
every key in body order (repeated keys included) with its value, so the audit sees
what a typed parse would hide: missing, extra and reordered keys, and values of
the wrong JSON kind.  Names compare case-folded.  The declared schema is a list
of (name, type) pairs; it is tiny and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.jsontext import json_kind

# JSON kinds accepted per declared type; JSON null always passes.
_ACCEPTED = {"bigint": ("integer",), "boolean": ("boolean",), "string": ("string",),
             "json_array": ("array",)}


def audit_json_records(records: DataFrame, declared: Sequence[tuple[str, str]], body: str = "body",
                       record_id: str = "response_id") -> DataFrame:
    """(rule, column_name, failures) for rules with failures.

    Rules: ``missing_column`` (declared name absent), ``extra_column`` (key outside the
    declared schema), ``order`` (present declared keys out of declared order), ``type``
    (present value of another JSON kind) and ``column_count`` (key count differs from
    the declared count).  ``declared`` types are ``bigint``, ``boolean``, ``string`` or
    ``json_array`` (array or null).  ``records`` should hold JSON objects only.
    """
    spark = records.sparkSession
    folded = [n.lower() for n, _ in declared]
    declared_df = spark.createDataFrame(
        [(n.lower(), n, t) for n, t in declared], "_k string, name string, type string")
    recs = records.select(record_id, F.from_json(body, "map<string, variant>").alias("_m")) \
        .where(F.col("_m").isNotNull())
    keys = F.map_keys("_m")

    # Row rules need only the key sequence of each record.
    position = F.create_map(*[x for i, k in enumerate(folded) for x in (F.lit(k), F.lit(i))])
    positions = F.filter(F.transform(keys, lambda k: F.element_at(position, F.lower(k))),
                         lambda p: p.isNotNull())
    # Per-record arrays are computed once, then read by every aggregate.
    per_record = recs.select(F.transform(keys, lambda k: F.lower(k)).alias("_lk"),
                             positions.alias("_pos"), F.size(keys).alias("_nk"))
    row_rules = per_record.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.array_sort("_pos") != F.col("_pos")).alias("order"),
        F.count_if(F.col("_nk") != F.lit(len(declared))).alias("column_count"),
        *[F.count_if(F.array_contains("_lk", F.lit(k))).alias(f"_p{i}") for i, k in enumerate(folded)])
    null_name = F.lit(None).cast("string")
    row_part = row_rules.select(F.inline(F.array(
        F.struct(F.lit("order").alias("rule"), null_name.alias("column_name"), F.col("order").alias("failures")),
        F.struct(F.lit("column_count").alias("rule"), null_name.alias("column_name"),
                 F.col("column_count").alias("failures")))))

    # Key rules: one row per (record, key) with its kind, matched to the broadcast declared schema.
    entries = recs.select(record_id, F.explode("_m").alias("key", "value")).select(
        record_id, "key", F.lower("key").alias("_k"), json_kind(F.col("value")).alias("kind"))
    matched = entries.join(F.broadcast(declared_df), "_k", "left")
    accepted = F.create_map(*[x for t, ks in _ACCEPTED.items() for x in (F.lit(t), F.array(*map(F.lit, ks)))])
    bad_kind = (F.col("kind") != "null") & ~F.array_contains(F.element_at(accepted, F.col("type")), F.col("kind"))
    # Only the rare violating entries reach the grouped count.
    events = matched.where(F.col("name").isNull() | bad_kind).select(
        record_id, F.when(F.col("name").isNull(), "extra_column").otherwise("type").alias("rule"),
        F.coalesce(F.col("name"), F.col("key")).alias("column_name"))
    per_rule = events.groupBy("rule", "column_name").agg(F.count_distinct(record_id).alias("failures"))
    missing = row_rules.select(F.inline(F.array(*[
        F.struct(F.lit("missing_column").alias("rule"), F.lit(name).alias("column_name"),
                 (F.col("_n") - F.col(f"_p{i}")).alias("failures"))
        for i, (name, _) in enumerate(declared)])))
    out = row_part.unionByName(per_rule).unionByName(missing)
    return out.where(F.col("failures") > 0).select("rule", "column_name", F.col("failures").cast("bigint"))


def audit_table_schema(df: DataFrame, column_list=None, ordered: bool = False, column_count=None,
                       types: dict[str, str] | None = None, forbidden=None, transform: str = "upper") -> DataFrame:
    """Schema rules on a typed table's own definition, as (rule, column_name) violations.

    ``column_list``: required columns (``ordered`` also requires that order, and with
    ``ordered`` the set must match exactly); ``forbidden``: columns that must be absent;
    ``column_count``: exact count; ``types``: column -> Spark simple type name (a
    missing column passes the type rule).  Names compare after ``transform``.
    """
    norm = (lambda s: s.upper()) if transform == "upper" else (lambda s: s.lower()) if transform == "lower" else (
        lambda s: s)
    cols = [norm(c) for c in df.columns]
    found: list[tuple[str, str | None]] = []
    for c in column_list or []:
        if norm(c) not in cols:
            found.append(("missing_column", c))
    if ordered and column_list is not None and [norm(c) for c in column_list] != cols:
        found.append(("order", None))
    for c in forbidden or []:
        if norm(c) in cols:
            found.append(("forbidden_column", c))
    if column_count is not None and len(cols) != column_count:
        found.append(("column_count", None))
    actual = {norm(f.name): f.dataType.simpleString() for f in df.schema.fields}
    for c, t in (types or {}).items():
        if norm(c) in actual and actual[norm(c)] != t.lower():
            found.append(("type", c))
    return df.sparkSession.createDataFrame(found, "rule string, column_name string")
