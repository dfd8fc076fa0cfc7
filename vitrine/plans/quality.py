"""Data-quality jobs over the raw catalogue tables.

Each job returns the violations of one check (an empty result passes), shaped as a
small report.  Parameters that define the rule (sets, bounds, patterns, as-of times)
are module constants so a team can read and change them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.checks import aggregates as A
from vitrine.checks import reconcile as X
from vitrine.checks import rows as R
from vitrine.checks import series as S
from vitrine.checks.core import bounds, group_violations
from vitrine.checks.schema_audit import audit_json_records
from vitrine.checks.suite import CheckSuite, FrameCheck, RowCheck, Severity
from vitrine.functions.jsontext import is_json_array
from vitrine.plans.models import build_objects_base
from vitrine.schemas import NESTED_JSON_COLUMNS, OBJECT_FIELDS
from vitrine.sources import listing, responses
from vitrine.tables import read_table

# Classifications accepted in the catalogue, exact case.
ACCEPTED_CLASSIFICATIONS = ("Prints", "Drawings", "Ceramics", "Textiles", "Paintings", "Sculpture",
                            "Photographs", "Coins", "Arms", "Furniture", "Glass", "Manuscripts", "Jewelry")
# Server-error statuses that must never be logged.
FORBIDDEN_STATUSES = (500, 502, 503)
# Allowed (status, listing_id) pairs of a fetch run.
ALLOWED_RUN_STATUS_PAIRS = (("succeeded", 1), ("succeeded", 2), ("failed", 1), ("failed", 2))
# URL patterns (SQL LIKE) of object pages and primary images.
OBJECT_URL_PATTERN = "https://collection.example/%"
PRIMARY_IMAGE_PATTERNS = ("", "https://img.collection.example/%")
# Accession numbers look like year.number.number with an optional letter suffix.
ACCESSION_REGEX = r"^[0-9]{4}\.[0-9]+\.[0-9]+([a-z-]*)$"
# The department expected to hold the most objects.
TOP_DEPARTMENTS = ("Works on Paper",)
# Fixed reference time of the recency and anomaly checks.
AS_OF = "2026-07-01 00:00:00"
# Metadata time format required by the quality suite: ISO instant with milliseconds and Z.
METADATA_ISO_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"


def _objects(spark, base_dir):
    return read_table(spark, base_dir, "objects")


def _responses(spark, base_dir):
    return read_table(spark, base_dir, "api_responses")


def _distinct_responses(spark, base_dir, *cols):
    return responses.distinct_responses(_responses(spark, base_dir).select("response_id", *cols))


# ----------------------------------------------------------------------------- row checks

def check_end_after_begin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object rows whose creation end year precedes the begin year."""
    o = _objects(spark, base_dir)
    return R.pair_a_greater_than_b(o, "objectEndDate", "objectBeginDate", or_equal=True) \
        .select("objectID", "objectBeginDate", "objectEndDate")


def check_latency_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged responses with latency outside 0..2000 ms (all logged rows)."""
    return R.values_between(_responses(spark, base_dir), "latency_ms", 0, 2000).select("response_id", "latency_ms")


def check_null_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latency must be present; error must be absent when a status exists."""
    r = _responses(spark, base_dir)
    a = R.not_null(r, "latency_ms").select(F.lit("latency_not_null").alias("check_name"), "response_id")
    b = R.values_null(r, "error", row_condition=F.col("http_status").isNotNull()).select(
        F.lit("error_null_with_status").alias("check_name"), "response_id")
    return a.unionByName(b)


def check_classification_in_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object rows whose classification is outside the accepted list (NULL fails)."""
    return R.values_in_set(_objects(spark, base_dir), "classification", ACCEPTED_CLASSIFICATIONS) \
        .select("objectID", "classification")


def check_status_not_in_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged response with a forbidden server-error status."""
    return R.values_not_in_set(_responses(spark, base_dir), "http_status", FORBIDDEN_STATUSES) \
        .select("response_id", "http_status")


def forbidden_statuses_found(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct forbidden statuses found in the log."""
    return R.values_not_in_set(_responses(spark, base_dir), "http_status", FORBIDDEN_STATUSES, distinct=True)


def check_title_not_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object rows whose title is empty after trimming spaces (tabs are kept)."""
    return R.not_empty_string(_objects(spark, base_dir), "title").select("objectID", "title")


def check_title_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object rows whose title length in characters is outside 1..500."""
    return R.value_lengths_between(_objects(spark, base_dir), "title", 1, 500).select(
        "objectID", F.char_length("title").cast("int").alias("title_length"))


def check_url_like_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object page and primary image URLs that do not match their LIKE patterns (NULL fails)."""
    o = _objects(spark, base_dir)
    a = R.match_like_patterns(o, "objectURL", [OBJECT_URL_PATTERN], null_fails=True).select(
        F.lit("object_url").alias("check_name"), "objectID", F.col("objectURL").alias("value"))
    b = R.match_like_patterns(o, "primaryImage", PRIMARY_IMAGE_PATTERNS, match_on="any", null_fails=True).select(
        F.lit("primary_image").alias("check_name"), "objectID", F.col("primaryImage").alias("value"))
    return a.unionByName(b)


def check_accession_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object rows whose accession number is not year.number.number (NULL fails)."""
    return R.match_regex(_objects(spark, base_dir), "accessionNumber", ACCESSION_REGEX) \
        .select("objectID", "accessionNumber")


def check_received_after_requested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged rows not received strictly after they were requested."""
    return R.pair_a_greater_than_b(_responses(spark, base_dir), "received_at", "requested_at") \
        .select("response_id", "requested_at", "received_at")


def check_run_status_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch runs whose (status, listing_id) is not an allowed pair."""
    return R.pair_values_in_set(read_table(spark, base_dir, "fetch_runs"), "status", "listing_id",
                                ALLOWED_RUN_STATUS_PAIRS).select("run_id", "status", "listing_id")


def check_distinct_urls_in_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object rows whose page URL and two image URLs are not all different."""
    cols = ["primaryImage", "primaryImageSmall", "objectURL"]
    return R.unique_within_record(_objects(spark, base_dir), cols).select("objectID", *cols)


# ----------------------------------------------------------------------------- aggregate checks

def check_compound_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """(objectID, metadataDate) combinations occurring more than once."""
    return A.compound_unique(_objects(spark, base_dir), ["objectID", "metadataDate"])


def check_department_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departments with no gallery number at all, or a single repository value."""
    o = _objects(spark, base_dir)
    a = A.at_least_one(o, "GalleryNumber", ["department"]).select(
        "department", F.lit("gallery_at_least_one").alias("check_name"))
    b = A.not_constant(o, "repository", ["department"]).select(
        "department", F.lit("repository_not_constant").alias("check_name"))
    return a.unionByName(b)


def check_constituents_proportion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departments where less than half the rows have constituents."""
    return A.not_null_proportion(_objects(spark, base_dir), "constituents", 0.5, 1.0, ["department"]) \
        .select("department", "proportion")


def check_latency_min_max_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose min latency < 5 ms, max > 5000 ms or total > 100 million ms."""
    r = _distinct_responses(spark, base_dir, "run_id", "latency_ms").where(F.col("latency_ms").isNotNull())
    parts = [A.stat_between(r, "latency_ms", "min", min_value=5, group_by=["run_id"]),
             A.stat_between(r, "latency_ms", "max", max_value=5000, group_by=["run_id"]),
             A.stat_between(r, "latency_ms", "sum", max_value=100_000_000, group_by=["run_id"])]
    out = None
    for stat, p in zip(("min", "max", "sum"), parts):
        p = p.select("run_id", F.lit(stat).alias("statistic"), F.col(stat).cast("bigint").alias("value"))
        out = p if out is None else out.unionByName(p)
    return out


def check_begin_year_mean_stdev(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classifications whose mean start year is outside 1400..1900 or whose deviation exceeds 300."""
    o = _objects(spark, base_dir).where(F.col("objectBeginDate").isNotNull())
    mean = A.stat_between(o, "objectBeginDate", "mean", 1400, 1900, group_by=["classification"]).select(
        "classification", F.lit("mean").alias("statistic"), F.col("mean").cast("double").alias("value"))
    sd = A.stat_between(o, "objectBeginDate", "stdev", max_value=300, group_by=["classification"]).select(
        "classification", F.lit("stdev").alias("statistic"), F.col("stdev").cast("double").alias("value"))
    return mean.unionByName(sd)


def check_median_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose exact median latency lies outside 100..400 ms."""
    r = _distinct_responses(spark, base_dir, "run_id", "latency_ms").where(F.col("latency_ms").isNotNull())
    return A.stat_between(r, "latency_ms", "median", 100, 400, group_by=["run_id"]).select(
        "run_id", F.col("median").alias("median_latency"))


def check_distinct_classifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departments holding more than 4 distinct classifications."""
    return A.distinct_count(_objects(spark, base_dir), "classification", "between", max_value=4,
                            group_by=["department"]).select(
        "department", F.col("distinct_count").alias("distinct_classifications"))


def check_accession_unique_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row when distinct accession numbers are under 99% of the non-NULL ones."""
    return A.proportion_unique_between(_objects(spark, base_dir), "accessionNumber", 0.99, 1.0) \
        .select("proportion")


def check_departments_in_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department values of objects that are no listed display name, and listed names never used."""
    o = _objects(spark, base_dir).select("department")
    names = read_table(spark, base_dir, "departments").where(F.col("displayName").isNotNull()) \
        .select(F.col("displayName").alias("value")).distinct()
    observed = o.select(F.col("department").alias("value")).distinct()
    not_in_set = observed.join(names, observed["value"].eqNullSafe(names["value"]), "left_anti")
    not_observed = names.join(observed, names["value"].eqNullSafe(observed["value"]), "left_anti")
    return (not_in_set.select(F.col("value").alias("department"), F.lit("not_in_set").alias("direction"))
            .unionByName(not_observed.select(F.col("value").alias("department"),
                                             F.lit("not_observed").alias("direction"))))


def check_top_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row when the most frequent department is not the expected one."""
    return A.most_common_value_in_set(_objects(spark, base_dir), "department", TOP_DEPARTMENTS, top_n=1) \
        .select(F.col("value").alias("department"), "n")


def check_culture_casing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Culture values written in more than one letter case."""
    return A.consistent_casing(_objects(spark, base_dir), "culture").select(
        F.col("value_lower").alias("culture_lower"), "variants")


def check_run_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs that logged fewer than 1 or more than 5000 distinct responses."""
    r = _distinct_responses(spark, base_dir, "run_id")
    return A.row_count_between(r, 1, 5000, group_by=["run_id"]).select("run_id", "n")


# ----------------------------------------------------------------------------- cross-table checks

def _run_outcomes(spark, base_dir) -> DataFrame:
    r = _distinct_responses(spark, base_dir, "run_id", "http_status")
    return r.groupBy("run_id").agg(F.count_if(F.col("http_status") == 200).alias("ok"),
                                   F.count_if(F.coalesce(F.col("http_status") != 200, F.lit(True))).alias("failed"))


def check_run_outcome_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose OK plus failed responses differ from the declared request count."""
    runs = read_table(spark, base_dir, "fetch_runs").where(F.col("ids_requested").isNotNull()) \
        .select("run_id", "ids_requested")
    joined = runs.join(_run_outcomes(spark, base_dir), "run_id", "left").select(
        "run_id", F.coalesce("ok", F.lit(0)).alias("ok"), F.coalesce("failed", F.lit(0)).alias("failed"),
        "ids_requested")
    return A.multicolumn_sum_equal(joined, ["ok", "failed"], "ids_requested", group_by=["run_id"]) \
        .join(joined, "run_id").select("run_id", "ok", "failed", "ids_requested")


def check_declared_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose logged distinct responses differ from the declared request count."""
    runs = read_table(spark, base_dir, "fetch_runs")
    logged = _distinct_responses(spark, base_dir, "run_id")
    diff = X.equal_expression(runs, F.sum(F.coalesce(F.col("ids_requested"), F.lit(0))), logged,
                              F.count(F.lit(1)), group_by=["run_id"])
    return diff.select("run_id", F.coalesce("expression", F.lit(0)).cast("bigint").alias("declared"),
                       F.coalesce("compare_expression", F.lit(0)).cast("bigint").alias("logged")) \
        .withColumn("difference", F.col("declared") - F.col("logged"))


def check_department_relationship(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object rows whose non-empty department is no department display name."""
    # The department listing is small and does not grow with the collection.
    parents = F.broadcast(read_table(spark, base_dir, "departments"))
    return X.relationships_where(_objects(spark, base_dir), "department", parents, "displayName",
                                 from_condition=F.col("department") != "").select("objectID", "department")


def _listing_one_positions(spark, base_dir, listing_id=1):
    return listing.listing_positions(read_table(spark, base_dir, "listing_pages"), listing_id=listing_id,
                                     reject_invalid=False)


def check_listing_matches_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids in exactly one of listing 1 and the loaded objects table."""
    a = _listing_one_positions(spark, base_dir).select("object_id").distinct()
    b = _objects(spark, base_dir).select(F.col("objectID").alias("object_id")).distinct()
    return X.equality(a, b).select("object_id", "which_diff")


def check_listing_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, count) pairs present on one side only between listing 1 and the objects table."""
    diff = X.cardinality_equality(_listing_one_positions(spark, base_dir), "object_id",
                                  _objects(spark, base_dir), "objectID", value_name="object_id")
    return diff.select("object_id", "n", "which_diff")


def check_department_rowcounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per department in the objects table against the newest fetched records."""
    a = _objects(spark, base_dir).select("department")
    b = responses.latest_ok_records(_responses(spark, base_dir)).select("department")
    out = X.equal_rowcount(a, b, ["department"])
    ca, cb = F.coalesce("count_a", F.lit(0)), F.coalesce("count_b", F.lit(0))
    return out.select("department", ca.alias("count_a"), cb.alias("count_b"), F.abs(ca - cb).alias("diff"))


def check_model_fewer_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct objects model must have fewer rows than the raw objects table."""
    o = _objects(spark, base_dir)
    out = X.fewer_rows_than(build_objects_base(o), o)
    cm, cr = F.col("count_a"), F.col("count_b")
    return out.select(cm.alias("count_model"), cr.alias("count_raw"),
                      F.when(cm >= cr, cm - cr + 1).otherwise(F.lit(0)).alias("score"))


def check_listing_rowcount_factor(spark: SparkSession, base_dir: str, factor: int = 1) -> DataFrame:
    """One row when listing 2's position count differs from listing 1's times ``factor``."""
    pos = listing.listing_positions(read_table(spark, base_dir, "listing_pages"))
    a = pos.where(F.col("listing_id") == 2)
    b = pos.where(F.col("listing_id") == 1)
    diff = X.row_count_equal_other_table(a, b, factor=factor)
    return diff.select(F.col("compare_expression").cast("bigint").alias("count_1"),
                       F.col("expression").cast("bigint").alias("count_2")) \
        .withColumn("difference", F.col("count_2") - F.col("count_1") * F.lit(factor))


def check_distinct_ids_equal(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row when the objects table and the OK responses hold different numbers of distinct ids."""
    ok = responses.ok_responses(_responses(spark, base_dir).select("object_id", "http_status", "body"))
    diff = X.distinct_count_equal_other_table(_objects(spark, base_dir), "objectID", ok, "object_id")
    return diff.select(F.col("expression").cast("bigint").alias("distinct_objects"),
                       F.col("compare_expression").cast("bigint").alias("distinct_fetched"))


def check_run_ok_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose share of status-200 responses is outside 0.9..1."""
    r = _distinct_responses(spark, base_dir, "run_id", "http_status")
    share = F.try_divide(F.count_if(F.col("http_status") == 200).cast("double"), F.count(F.lit(1)).cast("double"))
    return group_violations(r, ["run_id"], {"ok_share": share}, bounds(F.col("ok_share"), 0.9, 1.0))


# ----------------------------------------------------------------------------- order and time checks

def check_page_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing pages whose number is not the previous page number + 1."""
    pages = (read_table(spark, base_dir, "listing_pages").where(F.col("http_status") == 200)
             .select("listing_id", "page_no").distinct())
    out = S.sequential_values(pages, "page_no", 1, group_by=["listing_id"])
    return out.select("listing_id", "page_no", F.col("previous_page_no"))


def check_listing_increasing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing positions whose id is not greater than the id at the previous position."""
    return listing.order_breaks(read_table(spark, base_dir, "listing_pages"))


def check_run_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch runs with bad bounds or overlapping the next run (ordered by start, then id)."""
    runs = read_table(spark, base_dir, "fetch_runs").select("run_id", "started_at", "finished_at")
    out = S.mutually_exclusive_ranges(runs, "started_at", "finished_at", gaps="allowed",
                                      order_tiebreak=["run_id"])
    return out.select("run_id", "reason")


def check_worker_recency(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Workers that have not started a run in the 30 days before ``as_of``."""
    runs = read_table(spark, base_dir, "fetch_runs").where(F.col("worker").isNotNull())
    return S.recency(runs, "started_at", "day", 30, as_of, group_by=["worker"]).select(
        "worker", F.col("most_recent").alias("last_started"))


def check_recent_requests(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """One row when no request was logged in the day before ``as_of``."""
    return S.recent_data(_responses(spark, base_dir), "requested_at", "day", 1, as_of).select(
        F.col("last_value").alias("last_requested"))


def check_listing_recency(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Listing snapshots not fetched in the 120 days before ``as_of``."""
    pages = read_table(spark, base_dir, "listing_pages")
    return S.grouped_recent_data(pages, ["listing_id"], "fetched_at", "day", 120, as_of).select(
        "listing_id", F.col("last_value").alias("last_fetched"))


def check_missing_request_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between the first and last request dates (last excluded) without any request."""
    return S.data_for_every_n_datepart(_responses(spark, base_dir), "requested_at", "day").select(
        F.col("period_start").alias("date_day"))


def check_run_latency_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose total latency is more than 3 standard deviations from the mean run total."""
    r = _distinct_responses(spark, base_dir, "run_id", "latency_ms")
    return S.within_n_stdevs(r, "latency_ms", ["run_id"], 3, value_name="total_latency").select(
        "run_id", F.col("total_latency").cast("bigint"), "z")


def check_daily_request_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from 2026-06-17 to 2026-06-30 whose log-volume change breaks from the previous week."""
    r = _distinct_responses(spark, base_dir, "requested_at").withColumn("_one", F.lit(1))
    out = S.within_n_moving_stdevs(r, "_one", "requested_at", period="day", lookback_periods=1,
                                   trend_periods=7, sigma_threshold=3, take_diffs=True, take_logs=True,
                                   report_from="2026-06-17", report_to="2026-06-30")
    return out.select(F.col("period_start").alias("date_day"), "metric", "z")


# ----------------------------------------------------------------------------- suites and audits

def object_quality_suite(spark: SparkSession, base_dir: str, failing_rows_dir: str | None = None) -> DataFrame:
    """Seven object checks in one job with failure counts and pass/warn/error verdicts.

    With ``failing_rows_dir`` the violating rows of each check are stored there, one
    folder per check.
    """
    t = F.col("title")
    suite = CheckSuite(
        row_checks=[
            RowCheck("objectid_not_null", F.col("objectID").isNull()),
            RowCheck("title_not_empty", F.trim(t) == ""),
            RowCheck("date_order", F.col("objectEndDate") < F.col("objectBeginDate")),
            RowCheck("department_not_empty", F.trim(F.col("department")) == ""),
            RowCheck("metadata_date_format", ~F.coalesce(F.col("metadataDate").rlike(METADATA_ISO_REGEX),
                                                        F.lit(False))),
            RowCheck("measurements_json", F.col("measurements").isNotNull() & ~is_json_array("measurements")),
        ],
        frame_checks=[FrameCheck("objectid_unique", lambda df: R.unique(df, "objectID"))],
        severity=Severity(warn_share=0.01),
    )
    order = ["objectid_not_null", "objectid_unique", "title_not_empty", "date_order",
             "department_not_empty", "metadata_date_format", "measurements_json"]
    objects = _objects(spark, base_dir)
    if failing_rows_dir:
        for name, rows in suite.failing_rows(objects).items():
            rows.write.mode("overwrite").parquet(f"{failing_rows_dir}/{name}")
    report = suite.run(objects)
    rank = F.create_map(*[x for i, n in enumerate(order) for x in (F.lit(n), F.lit(i))])
    return report.orderBy(F.element_at(rank, F.col("check_name")))


def schema_drift_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of OK response bodies breaking each rule of the declared object schema."""
    ok = responses.distinct_responses(responses.ok_responses(
        _responses(spark, base_dir).select("response_id", "http_status", "body")))
    declared = [(n, "json_array" if n in NESTED_JSON_COLUMNS else t) for n, t in OBJECT_FIELDS]
    return audit_json_records(ok, declared)
