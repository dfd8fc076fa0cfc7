"""Logged object API responses: outcomes, OK records, rejects and current records.

Every request of a fetch run is logged as one ``api_responses`` row.  A row can be
logged twice (identical copies share a ``response_id``), arrive late, or carry a
truncated body.  A response is **OK** when its status is 200 and its body parses
as a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.jsontext import (RECORD_PARSE_SCHEMA, is_one_json_object, object_record_struct,
                                       typed_record_fields)
from vitrine.schemas import OBJECT_COLUMNS, OBJECT_FIELDS

OUTCOMES = ("ok", "invalid_body", "not_found", "http_error", "transport_error")


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``.

    Rows sharing a ``response_id`` are identical copies, so removing exact duplicates
    of the projected columns leaves one row per id.  This plans as a hash aggregate
    that also combines copies map-side, unlike a keyed de-duplication, which keeps
    the first value of every other column in a sort-based aggregate.
    """
    return responses.distinct()


def is_ok(status: str | Column = "http_status", body: str | Column = "body") -> Column:
    status = F.col(status) if isinstance(status, str) else status
    return F.coalesce((status == 200) & is_one_json_object(body), F.lit(False))


def outcome(status: str = "http_status", body: str = "body") -> Column:
    """Outcome class of one logged request."""
    s = F.col(status)
    return (F.when(s.isNull(), "transport_error")
            .when((s == 200) & is_one_json_object(body), "ok")
            .when(s == 200, "invalid_body")
            .when(s == 404, "not_found")
            .otherwise("http_error"))


def with_outcome(responses: DataFrame) -> DataFrame:
    return responses.withColumn("outcome", outcome())


def outcome_counts(responses: DataFrame) -> DataFrame:
    """(run_id, outcome, responses, objects) over distinct responses."""
    # The outcome is told in the scan, so no body is shuffled to remove copies.
    classified = distinct_responses(with_outcome(responses).select("response_id", "run_id", "object_id", "outcome"))
    return classified.groupBy("run_id", "outcome").agg(
        F.count("*").alias("responses"), F.count_distinct("object_id").alias("objects"))


def rejects(responses: DataFrame) -> DataFrame:
    """Every non-OK distinct response: (response_id, object_id, outcome, error)."""
    classified = with_outcome(responses).where(F.col("outcome") != "ok")
    return distinct_responses(classified.select("response_id", "object_id", "outcome", "error"))


def ok_responses(responses: DataFrame) -> DataFrame:
    return responses.where(is_ok())


def parse_records(ok: DataFrame, keep: tuple[str, ...] = ("response_id", "run_id", "requested_at")) -> DataFrame:
    """``keep`` columns plus the 57 typed object columns parsed from ``body``.

    The body is parsed once into a struct column and the typed columns are projected
    from it; a single expression reading 57 fields of ``from_json`` would be split by
    the optimizer into one parse per field.
    """
    parsed = ok.select(*keep, object_record_struct("body").alias("_p"))
    return parsed.select(*keep, *typed_record_fields("_p"))


def parsed_ok_records(responses: DataFrame) -> DataFrame:
    """One typed record per distinct OK ``response_id``.

    Copies are removed on the narrow raw row before parsing, so each body is parsed once.
    """
    narrow = responses.select("response_id", "run_id", "requested_at", "http_status", "body")
    return parse_records(distinct_responses(ok_responses(narrow)))


def latest_ok_responses(responses: DataFrame) -> DataFrame:
    """Per ``object_id`` the OK response with the latest ``requested_at`` (larger id on ties).

    The top-1 filter runs before and after the shuffle, so a hot object (a canary id
    requested on every run) reaches the final task as one row per input partition.
    """
    narrow = ok_responses(responses.select(
        "response_id", "run_id", "object_id", "requested_at", "http_status", "body"))
    w = Window.partitionBy("object_id").orderBy(F.col("requested_at").desc(), F.col("response_id").desc())
    return narrow.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_ok_records(responses: DataFrame) -> DataFrame:
    """Current record per object: response_id, run_id, requested_at and the 57 object columns."""
    return parse_records(latest_ok_responses(responses))


def record_columns(records: DataFrame) -> DataFrame:
    """Only the 57 object columns, in declared order."""
    return records.select(*OBJECT_COLUMNS)


def extra_keys_per_run(responses: DataFrame) -> DataFrame:
    """Keys of OK bodies outside the declared object schema: (run_id, key, records)."""
    ok = ok_responses(responses.select("response_id", "run_id", "http_status", "body"))
    keys = ok.select("run_id", "response_id", F.explode(F.json_object_keys("body")).alias("key"))
    return (keys.where(~F.col("key").isin(OBJECT_COLUMNS))
            .groupBy("run_id", "key").agg(F.count_distinct("response_id").alias("records")))


def records_from_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Object records from landed JSON-lines files (one API record per line).

    The declared parse schema is used (no inference pass); nested fields stay JSON text.
    """
    raw = spark.read.schema(RECORD_PARSE_SCHEMA).option("mode", "PERMISSIVE").json(path)
    return raw.select(*[F.col(f"`{f.name}`").alias(f.name) for f in RECORD_PARSE_SCHEMA.fields]) \
        .select(*typed_fields_of_columns())


def typed_fields_of_columns() -> list[Column]:
    """The 57 typed object columns from a frame already holding the parse-schema columns."""
    return [(F.col(n).try_cast("bigint") if k == "bigint" else F.col(n)).alias(n) for n, k in OBJECT_FIELDS]
