"""Catalogue jobs over the loaded objects table and the response log.

Reshaping (dedupe, pivot, unpivot, projection, cleaning), enrichment (URLs,
measurements, distances, histograms), profiles, reconciliation with departments,
related-object grouping, approximate monitoring aggregates and run reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import numeric, urls
from vitrine.functions.dates import parse_metadata_ts
from vitrine.functions.keys import surrogate_key
from vitrine.operators import reshape, sketches
from vitrine.operators.graph import connected_components
from vitrine.operators.nested import flatten_json_array
from vitrine.plans.ingest import dedupe_versions
from vitrine.plans.models import build_object_measurements
from vitrine.schemas import CONSTITUENT_ELEMENT, OBJECT_COLUMNS, TAG_ELEMENT
from vitrine.sources import responses
from vitrine.tables import read_table

# Classifications cross-tabulated per department, in report order.
PIVOT_CLASSIFICATIONS = ("Prints", "Drawings", "Ceramics", "Paintings", "Photographs")

# Location-detail columns left out of the compact objects projection.
LOCATION_DETAIL_COLUMNS = ("state", "county", "region", "subregion", "locale", "locus",
                           "excavation", "river", "linkResource")

# Creation-year histogram: 10 buckets of 100 years over [1000, 2000).
HISTOGRAM_RANGE = (1000, 2000, 10)


def _objects(spark, base_dir):
    return read_table(spark, base_dir, "objects")


# ----------------------------------------------------------------------------- reshaping

def dedupe_object_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per object: the version with the latest metadata time."""
    return dedupe_versions(_objects(spark, base_dir))


def object_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct version of each object with the metadata-time range it was current for.

    Exact repeat rows are one version.  Versions are ordered by their metadata time
    (unreadable times first, ties by the version key); ``valid_to`` is the next
    version's time and NULL for the current one.  The window is per object, whose
    versions are few.
    """
    versions = _objects(spark, base_dir).distinct().select(
        "objectID", "metadataDate", surrogate_key(*[c for c in OBJECT_COLUMNS]).alias("version_key"),
        parse_metadata_ts("metadataDate").alias("valid_from"))
    w = Window.partitionBy("objectID").orderBy(F.col("valid_from").asc_nulls_first(), "version_key")
    return versions.select(
        "objectID", F.row_number().over(w).cast("int").alias("version_no"), "version_key", "metadataDate",
        "valid_from", F.lead("valid_from").over(w).alias("valid_to"),
        F.lead("version_key").over(w).isNull().alias("is_current"))


def union_tables_by_pattern(spark: SparkSession, base_dir: str, table_pattern: str = "%OBJECT%",
                            exclude: str = "%_base") -> DataFrame:
    """Union by name the raw tables of ``base_dir`` whose names match a pattern.

    Here the catalogue's object-shaped tables are combined: the loaded objects table
    and the current records parsed from the response log (registered as
    ``latest_objects``), each row tagged with its source table.  Matching is
    case-insensitive and ``exclude`` removes names.
    """
    candidates = {
        "objects": lambda: _objects(spark, base_dir),
        "latest_objects": lambda: responses.record_columns(
            responses.latest_ok_records(read_table(spark, base_dir, "api_responses"))),
        "departments": lambda: read_table(spark, base_dir, "departments"),
        "api_responses": lambda: read_table(spark, base_dir, "api_responses"),
    }
    chosen = reshape.paths_by_pattern(list(candidates), table_pattern, exclude)
    if not chosen:
        raise ValueError(f"no table matches {table_pattern!r}")
    return reshape.union_relations([candidates[n]() for n in chosen], names=chosen,
                                   source_column_name="_source_relation")


def pivot_department_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per department with one count column per chosen classification (0 when none)."""
    return reshape.pivot(_objects(spark, base_dir), ["department"], "classification",
                         PIVOT_CLASSIFICATIONS, agg="sum").select(
        "department", *[F.col(c).cast("bigint").alias(c) for c in PIVOT_CLASSIFICATIONS])


def unpivot_object_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three rows per object row: the boolean flags as text (NULL kept)."""
    flags = _objects(spark, base_dir).select("objectID", "isHighlight", "isPublicDomain", "isTimelineWork")
    return reshape.unpivot(flags, exclude=["objectID"], cast_to="string")


def objects_except_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The objects table without its location-detail columns."""
    return reshape.star(_objects(spark, base_dir), except_=LOCATION_DETAIL_COLUMNS)


def blank_strings_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """The objects table with '' turned into NULL in every text column."""
    return reshape.blank_strings_to_null(_objects(spark, base_dir))


def classification_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct classifications with their row counts, most frequent first."""
    return reshape.column_value_counts(_objects(spark, base_dir), "classification")


FACETS = ("classification", "culture", "period", "dynasty", "country")


def catalogue_facets(spark: SparkSession, base_dir: str, order_by: list | None = None, default: str = "(none)") -> DataFrame:
    """The filter lists of a catalogue browser: each facet's values with their objects, most objects first."""
    values = reshape.ranked_column_values(_objects(spark, base_dir), FACETS, "objectID", order_by, default)
    return values.select(F.col("column_name").alias("facet"), "value", F.col("n").alias("objects"), "rank")


# ----------------------------------------------------------------------------- enrichment

def image_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every full-size image once, with the objects that show it: the work list for a mirror of the images."""
    objects = _objects(spark, base_dir).select("objectID", "primaryImage", "additionalImages")
    elements = F.try_variant_get(F.try_parse_json("additionalImages"), F.lit("$"), "array<variant>")
    others = F.transform(F.filter(elements, lambda e: F.schema_of_variant(e) == "STRING"), lambda e: F.try_variant_get(e, F.lit("$"), "string"))
    image = lambda url, primary: F.struct(url.alias("image_url"), F.lit(primary).alias("is_primary"))
    images = F.concat(F.array(image(F.col("primaryImage"), True)),
                      F.transform(F.coalesce(others, F.array().cast("array<string>")), lambda u: image(u, False)))
    return (objects.select("objectID", F.inline(images)).where("image_url != ''").groupBy("image_url").agg(
        F.min("objectID").alias("object_id"), F.count_distinct("objectID").alias("objects"), F.max("is_primary").alias("is_primary")))


def measurement_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aspect ratio (height / width) and summed dimensions per measured element."""
    m = build_object_measurements(_objects(spark, base_dir))
    return m.select("object_id", "measurement_element_name", "measurement_element_description",
                    numeric.safe_divide("height", "width").alias("aspect_ratio"),
                    numeric.safe_add("height", "width", "depth").cast("double").alias("dimension_sum"))


def begin_date_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects per 100-year bucket of creation start year (0 below 1000, 11 from 2000)."""
    lo, hi, n = HISTOGRAM_RANGE
    return (_objects(spark, base_dir)
            .select(numeric.width_bucket("objectBeginDate", lo, hi, n).alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("objects")))


def add_distances(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str) -> DataFrame:
    """Add great-circle distances between two points of each row, in miles and kilometres.

    The radius is 3961 miles; kilometres are miles x 1.60934.  Rows with a missing
    coordinate get NULL distances.
    """
    return df.withColumns({
        "distance_mi": numeric.haversine_distance(lat1, lon1, lat2, lon2, "mi"),
        "distance_km": numeric.haversine_distance(lat1, lon1, lat2, lon2, "km"),
    })


def object_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle distance of every object transport; repeated rows of a move count once."""
    moves = read_table(spark, base_dir, "object_moves").dropDuplicates(["move_id"])
    return (add_distances(moves, "from_latitude", "from_longitude", "to_latitude", "to_longitude")
            .select("move_id", "object_id", "distance_mi", "distance_km"))


def object_url_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path and id parameter of every distinct object page URL."""
    u = _objects(spark, base_dir).select(F.col("objectURL").alias("object_url")) \
        .where(F.col("object_url").isNotNull()).distinct()
    return u.select("object_url", urls.url_host("object_url").alias("url_host"),
                    urls.url_path("object_url").alias("url_path"),
                    urls.url_parameter("object_url", "id").alias("url_id"))


# ----------------------------------------------------------------------------- latency statistics

def _latencies(spark, base_dir) -> DataFrame:
    resp = read_table(spark, base_dir, "api_responses").select("response_id", "run_id", "latency_ms")
    return responses.distinct_responses(resp).where(F.col("latency_ms").isNotNull())


def latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact interpolated p50, p90, p99 of response latency per run.

    ``percentile`` keeps a value -> count map per group, so memory is bounded by the
    number of distinct latencies, not by the number of responses.
    """
    q = F.percentile(F.col("latency_ms").cast("double"), [0.5, 0.9, 0.99])
    agg = _latencies(spark, base_dir).groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("run_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


# Latency histogram: 20 buckets of 100 ms over [0, 2000) ms.
LATENCY_HISTOGRAM_RANGE = (0, 2000, 20)


def latency_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses per run and 100 ms latency bucket (0 below 0 ms, 21 from 2000 ms)."""
    lo, hi, n = LATENCY_HISTOGRAM_RANGE
    return (_latencies(spark, base_dir)
            .select("run_id", numeric.width_bucket("latency_ms", lo, hi, n).alias("bucket"))
            .groupBy("run_id", "bucket").agg(F.count(F.lit(1)).alias("responses")))


def approx_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate q50, q95, q99 latency per run (observed values, rank error << 1%)."""
    out = sketches.approx_quantiles(_latencies(spark, base_dir), ["run_id"], "latency_ms",
                                    [0.5, 0.95, 0.99], ["q50", "q95", "q99"], accuracy=10_000)
    return out.select("run_id", "n", *[F.col(c).cast("int").alias(c) for c in ("q50", "q95", "q99")])


# ----------------------------------------------------------------------------- constituents and tags

def _constituent_entries(objects: DataFrame) -> DataFrame:
    flat = flatten_json_array(
        objects.select("objectID", "department", "objectBeginDate", "objectEndDate", "constituents"),
        "constituents", CONSTITUENT_ELEMENT, keep=["objectID", "department", "objectBeginDate", "objectEndDate"])
    return flat.where(F.col("_e").isNotNull()).select(
        "objectID", "department", "objectBeginDate", "objectEndDate",
        F.col("_e.constituentID").alias("constituent_id"), F.col("_e.name").alias("name"),
        F.col("_e.role").alias("role"))


def approx_distinct_constituents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct constituents per department, in one pass with mergeable sketches."""
    entries = _constituent_entries(_objects(spark, base_dir))
    return sketches.approx_distinct(entries, ["department"], "constituent_id", name="approx_constituents")


def constituent_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per constituent: smallest name, distinct objects, sorted roles and creation year span."""
    entries = _constituent_entries(_objects(spark, base_dir)).where(F.col("constituent_id").isNotNull())
    return entries.groupBy("constituent_id").agg(
        F.min("name").alias("constituent_name"),
        F.count_distinct("objectID").alias("objects"),
        F.array_sort(F.collect_set("role")).alias("roles"),
        F.min("objectBeginDate").alias("first_year"),
        F.max("objectEndDate").alias("last_year"))


def constituent_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constituent ids recorded under more than one name across objects, for authority cleanup.

    One row per such id: the distinct non-NULL names (sorted) and their number.
    """
    entries = _constituent_entries(_objects(spark, base_dir)).where(
        F.col("constituent_id").isNotNull() & F.col("name").isNotNull())
    names = entries.select("constituent_id", "name").distinct()
    return (names.groupBy("constituent_id").agg(F.array_sort(F.collect_list("name")).alias("names"),
                                                F.count(F.lit(1)).alias("n_names"))
            .where(F.col("n_names") > 1))


def object_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct (object, term, AAT URL, Wikidata URL) of the tags JSON."""
    flat = flatten_json_array(_objects(spark, base_dir).select("objectID", "tags"), "tags", TAG_ELEMENT,
                              keep=["objectID"])
    return flat.where(F.col("_e").isNotNull()).select(
        F.col("objectID").alias("object_id"), F.col("_e.term").alias("term"),
        F.col("_e.AAT_URL").alias("aat_url"), F.col("_e.Wikidata_URL").alias("wikidata_url")).distinct()


def related_object_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of objects linked by shared constituent ids."""
    objects = _objects(spark, base_dir)
    links = _constituent_entries(objects).select("objectID", "constituent_id")
    groups = connected_components(objects.select("objectID"), links, node="objectID", via="constituent_id")
    return groups.select(F.col("objectID").alias("object_id"), "group_id", "group_size")


# ----------------------------------------------------------------------------- departments

def _normal_name(c):
    """Trim, collapse runs of white space to one space, lower-case."""
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def department_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects per department matched by normalised name, plus one unmatched row.

    Each object counts once, under the department of its latest version (ties: the
    smallest department text).  Departments without objects appear with 0.
    """
    objects = _objects(spark, base_dir).select("objectID", "department", "metadataDate")
    ranked = reshape.deduplicate(objects.withColumn("_ts", parse_metadata_ts("metadataDate")), ["objectID"],
                                 [F.col("_ts").desc_nulls_last(), F.col("department").asc_nulls_last()])
    current = ranked.select("objectID", _normal_name(F.col("department")).alias("_norm"))
    deps = (read_table(spark, base_dir, "departments")
            .where(F.col("departmentId").isNotNull() & F.col("displayName").isNotNull())
            .select(F.col("departmentId").alias("department_id"), F.col("displayName").alias("department_name"),
                    _normal_name(F.col("displayName")).alias("_norm")))
    # A listing may repeat an id under several names, or a name under several ids: each name
    # leads to its smallest id, and an id is shown under its smallest name.
    ids = deps.groupBy("_norm").agg(F.min("department_id").alias("department_id"))
    names = deps.groupBy("department_id").agg(F.min("department_name").alias("department_name"))
    # The department listing is small and does not grow with the collection.
    counts = (current.join(F.broadcast(ids), "_norm", "left").groupBy("department_id")
              .agg(F.count(F.lit(1)).alias("objects")))
    listed = names.join(counts, "department_id", "left").select(
        "department_id", "department_name", F.coalesce("objects", F.lit(0)).alias("objects"))
    unmatched = (counts.where(F.col("department_id").isNull()).agg(F.sum("objects").alias("objects"))
                 .select(F.lit(None).cast("bigint").alias("department_id"),
                         F.lit(None).cast("string").alias("department_name"),
                         F.coalesce(F.col("objects"), F.lit(0)).cast("bigint").alias("objects")))
    return listed.unionByName(unmatched)


def department_catalogue_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per department of the newest fetched records: objects, public-domain share,
    highlights and objects with an image."""
    recs = responses.latest_ok_records(read_table(spark, base_dir, "api_responses"))
    return (recs.select(F.trim(F.col("department")).alias("department"), "objectID", "isPublicDomain",
                        "isHighlight", "primaryImage")
            .groupBy("department").agg(
                F.count(F.lit(1)).alias("objects"),
                F.avg(F.coalesce(F.col("isPublicDomain"), F.lit(False)).cast("double")).alias("public_domain_share"),
                F.count_if(F.coalesce(F.col("isHighlight"), F.lit(False))).alias("highlights"),
                F.count_if(F.col("primaryImage").isNotNull() & (F.col("primaryImage") != "")).alias("with_image")))


def fetch_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fetch run: status, duration, responses, OK, late arrivals and distinct objects."""
    runs = read_table(spark, base_dir, "fetch_runs")
    resp = responses.distinct_responses(read_table(spark, base_dir, "api_responses").select(
        "response_id", "run_id", "object_id", "requested_at", "received_at", responses.is_ok().alias("is_ok")))
    late = F.col("received_at") > F.timestamp_add("HOUR", F.lit(1), F.col("requested_at"))
    stats = resp.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if("is_ok").alias("ok"),
        F.count_if(late).alias("late"),
        F.count_distinct("object_id").alias("objects"))
    duration = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / F.lit(1e6)
    joined = runs.join(stats, "run_id", "left")
    return joined.select("run_id", "status", duration.cast("double").alias("duration_s"),
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("responses", "ok", "late", "objects")])


def fetch_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per second and share of throttled (429) responses per run and minute of request time."""
    runs = read_table(spark, base_dir, "fetch_runs").select("run_id", "max_workers")
    requests = responses.distinct_responses(read_table(spark, base_dir, "api_responses").select(
        "response_id", "run_id", "requested_at", "http_status"))
    minutes = requests.groupBy("run_id", F.date_trunc("minute", "requested_at").cast("timestamp_ntz").alias("minute")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("http_status") == 429).alias("throttled"))
    return minutes.join(runs, "run_id", "left").select(
        "run_id", "minute", "max_workers", "requests", (F.col("requests") / 60).alias("requests_per_second"), "throttled",
        (F.col("throttled") / F.col("requests")).alias("throttled_share"))
