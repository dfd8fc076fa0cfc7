"""Ingest jobs: listing snapshots, fetch outcomes, record parsing and raw-table loads.

Output tables are written under the session's work folder (see
:func:`vitrine.session.work_root`), in a ``catalogue`` folder per base folder name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.reshape import deduplicate, series_to
from vitrine.plans import models
from vitrine.session import new_run_dir, work_root
from vitrine.sources import listing, responses, sinks, versions
from vitrine.sources.departments import clean_departments
from vitrine.functions.dates import parse_metadata_ts
from vitrine.schemas import OBJECT_COLUMNS
from vitrine.tables import read_table


def catalogue_dir(spark: SparkSession, base_dir: str) -> str:
    """Folder of the loaded raw tables that belong to the catalogue in ``base_dir``."""
    name = base_dir.rstrip("/").rsplit("/", 1)[-1] or "catalogue"
    return f"{work_root(spark)}/catalogue-{name}"


# ----------------------------------------------------------------------------- listings

def listing_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listed position of every valid listing snapshot: (listing_id, pos, object_id)."""
    return listing.listing_positions(read_table(spark, base_dir, "listing_pages"))


def listing_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings rejected by ``listing_ids``: a page without any successful fetch."""
    return listing.rejected_listings(read_table(spark, base_dir, "listing_pages"))


def failed_page_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failed attempt to fetch a listing page, and whether the page was fetched at another time."""
    pages = read_table(spark, base_dir, "listing_pages").withColumn(
        "good", F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("object_ids").isNotNull())
    fetched = pages.where("good").select("listing_id", "page_no").distinct().withColumn("recovered", F.lit(True))
    failed = pages.where("not good").select("listing_id", "page_no", "fetched_at", "http_status").distinct()
    return (failed.join(fetched, ["listing_id", "page_no"], "left")
            .withColumn("recovered", F.coalesce("recovered", F.lit(False))))


def first_listed_ids(spark: SparkSession, base_dir: str, listing_id: int | None = None,
                     n: int | None = 5000) -> DataFrame:
    """The first ``n`` ids of a listing in listing order (the latest listing by default)."""
    return listing.first_listed_ids(read_table(spark, base_dir, "listing_pages"), listing_id, n)


def listing_changes(spark: SparkSession, base_dir: str, old_listing: int = 1,
                    new_listing: int = 2) -> DataFrame:
    """Ids added to or removed from the collection between two snapshots."""
    return listing.listing_changes(read_table(spark, base_dir, "listing_pages"), old_listing, new_listing)


def number_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integers 1..n, n being the largest number of distinct pages of any listing."""
    pages = read_table(spark, base_dir, "listing_pages")
    bound = (pages.groupBy("listing_id").agg(F.count_distinct("page_no").alias("n"))
             .agg(F.max("n").alias("n")))
    return series_to(bound, "n")


# ----------------------------------------------------------------------------- runs and responses

def _select_run(runs: DataFrame, run_id: int | None, candidates: DataFrame | None = None) -> DataFrame:
    """One-row frame with the chosen run (explicit id, or the latest started among candidates)."""
    if run_id is not None:
        return runs.where(F.col("run_id") == F.lit(run_id))
    pool = runs if candidates is None else runs.join(candidates, "run_id", "left_semi")
    return pool.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1)


def pending_fetch_ids(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Ids of a stopped run's sample that still lack an OK response in that run.

    The default run is the latest started run whose status is not ``succeeded``.
    The sample is the run's first ``sample_size`` listing positions (all when NULL).
    """
    runs = read_table(spark, base_dir, "fetch_runs")
    pages = read_table(spark, base_dir, "listing_pages")
    resp = read_table(spark, base_dir, "api_responses")
    if run_id is None:
        run = _select_run(runs.where(F.col("status") != "succeeded"), None)
    else:
        run = _select_run(runs, run_id)
    # The chosen run is one row; broadcasting it keeps the listing's rows (all one key) spread.
    run = F.broadcast(run.select("run_id", "listing_id", "sample_size"))
    positions = listing.listing_positions(pages.join(run.select("listing_id"), "listing_id", "left_semi"),
                                          reject_invalid=False)
    sample = (positions.join(run, "listing_id")
              .where(F.col("sample_size").isNull() | (F.col("pos") < F.col("sample_size")))
              .groupBy("run_id", "object_id").agg(F.min("pos").alias("pos")))
    # distinct() combines map-side, so an object requested on every run (a canary id)
    # reaches the join as one row per run instead of one per request.
    of_run = resp.select("run_id", "object_id", "http_status", "body").join(run.select("run_id"), "run_id", "left_semi")
    ok = responses.ok_responses(of_run).select("run_id", "object_id").distinct()
    return sample.join(ok, ["run_id", "object_id"], "left_anti").select("run_id", "object_id", "pos")


def fetch_outcomes(spark: SparkSession, base_dir: str, rejects_target: str | None = None) -> DataFrame:
    """Responses and objects per (run, outcome) over distinct logged responses.

    The rejects table of the fetch (every non-OK response with its outcome and error)
    is written to ``rejects_target`` (default: ``fetch_rejects`` in the catalogue folder).
    """
    resp = read_table(spark, base_dir, "api_responses")
    target = rejects_target or f"{catalogue_dir(spark, base_dir)}/fetch_rejects"
    responses.rejects(resp).write.mode("overwrite").parquet(target)
    return responses.outcome_counts(resp)


def fetch_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejects table of a fetch: every non-OK distinct response with its outcome and error."""
    return responses.rejects(read_table(spark, base_dir, "api_responses"))


def parse_object_responses(spark: SparkSession, base_dir: str, side_dir: str | None = None) -> DataFrame:
    """Typed object records of every distinct OK response, parsed against the declared schema.

    Side outputs go to ``side_dir`` (default: the catalogue folder): ``parse_rejects``
    (response_id, reason) for every non-OK response, and ``unknown_keys_per_run`` with
    the count of records carrying each key outside the schema per run.
    """
    resp = read_table(spark, base_dir, "api_responses")
    side = side_dir or catalogue_dir(spark, base_dir)
    responses.rejects(resp).select("response_id", F.col("outcome").alias("reason")) \
        .write.mode("overwrite").parquet(f"{side}/parse_rejects")
    responses.extra_keys_per_run(resp).write.mode("overwrite").parquet(f"{side}/unknown_keys_per_run")
    return responses.parsed_ok_records(resp)


def parse_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses set aside by parsing: (response_id, reason)."""
    rej = responses.rejects(read_table(spark, base_dir, "api_responses"))
    return rej.select("response_id", F.col("outcome").alias("reason"))


def unknown_keys_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of OK bodies outside the declared schema, counted per run."""
    return responses.extra_keys_per_run(read_table(spark, base_dir, "api_responses"))


def latest_object_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest OK response per object as its current record."""
    return responses.latest_ok_records(read_table(spark, base_dir, "api_responses"))


# ----------------------------------------------------------------------------- raw-table loads

def load_departments(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Replace the raw departments table with the cleaned department listing."""
    data = clean_departments(read_table(spark, base_dir, "departments"))
    path = target or f"{catalogue_dir(spark, base_dir)}/departments"
    return sinks.full_refresh(data, path=path)


def run_records(resp: DataFrame, runs: DataFrame, run_id: int | None = None) -> DataFrame:
    """Parsed records of one run's distinct OK responses (default: latest started run with one)."""
    ok = responses.ok_responses(resp.select("response_id", "run_id", "requested_at", "http_status", "body"))
    run = F.broadcast(_select_run(runs, run_id, candidates=ok.select("run_id").distinct()).select("run_id"))
    return responses.parse_records(responses.distinct_responses(ok.join(run, "run_id", "left_semi")))


def objects_full_refresh(spark: SparkSession, base_dir: str, run_id: int | None = None,
                         target: str | None = None) -> DataFrame:
    """Replace the raw objects table with one run's fetched records (57 columns, declared order)."""
    records = run_records(read_table(spark, base_dir, "api_responses"),
                          read_table(spark, base_dir, "fetch_runs"), run_id)
    path = target or f"{catalogue_dir(spark, base_dir)}/objects"
    return sinks.full_refresh(records.select(*OBJECT_COLUMNS), path=path)


def dedupe_versions(objects: DataFrame) -> DataFrame:
    """One row per objectID: the version with the latest readable ``metadataDate``.

    Among versions of one time a hash of the whole row decides, so the order of the rows does not matter.
    """
    ts = parse_metadata_ts("metadataDate")
    return deduplicate(objects.withColumns({"_ts": ts, "_row": F.xxhash64(*objects.columns)}), ["objectID"],
                       [F.col("_ts").desc_nulls_last(), F.col("_row")]).drop("_ts", "_row")


def merged_objects(objects: DataFrame, resp: DataFrame) -> DataFrame:
    """Current objects after merging the newest OK responses into the loaded table."""
    existing = dedupe_versions(objects).select(*OBJECT_COLUMNS)
    new = responses.record_columns(responses.latest_ok_records(resp))
    return sinks.merge_latest(existing, new, "objectID")


def upsert_objects(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge the newest OK responses into the loaded objects table and write the result."""
    merged = merged_objects(read_table(spark, base_dir, "objects"), read_table(spark, base_dir, "api_responses"))
    path = target or f"{catalogue_dir(spark, base_dir)}/objects_current"
    return sinks.full_refresh(merged, path=path)


def refreshed_objects(objects: DataFrame, resp: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per listed object: its newest OK response, else its loaded row, if it has either."""
    newest = responses.parse_records(responses.latest_ok_responses(resp), keep=("object_id",))
    fetched = newest.join(listed, "object_id", "left_semi")
    loaded = dedupe_versions(objects).select(F.col("objectID").alias("object_id"), *OBJECT_COLUMNS).join(listed, "object_id", "left_semi")
    return fetched.unionByName(loaded.join(newest.select("object_id"), "object_id", "left_anti")).select(*OBJECT_COLUMNS)


def refresh_actions(objects: DataFrame, resp: DataFrame, listed: DataFrame) -> DataFrame:
    """What a refresh does with each listed or loaded object: (object_id, action)."""
    fetched = responses.ok_responses(resp.select("object_id", "http_status", "body"))
    sources = {"listed": listed, "fetched": fetched, "loaded": objects.select(F.col("objectID").alias("object_id"))}
    marked = [rows.select("object_id", *[F.lit(name == other).alias(other) for other in sources]) for name, rows in sources.items()]
    found = marked[0].union(marked[1]).union(marked[2]).groupBy("object_id").agg(*[F.max(name).alias(name) for name in sources])
    action = (F.when(~F.col("listed"), "removed")
              .when(F.col("fetched"), F.when(F.col("loaded"), "updated").otherwise("added"))
              .otherwise(F.when(F.col("loaded"), "kept").otherwise("missing")))
    return found.where("listed or loaded").select("object_id", action.alias("action"))


def incremental_refresh_run(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Bring the loaded objects in line with the latest complete listing and report what happened to each.

    Objects are added or updated from their newest OK response, kept if they have none, and removed when
    they are no longer listed.  The result becomes the new version of the table at ``target`` (default:
    ``objects_refreshed`` in the catalogue folder, see :mod:`vitrine.sources.versions`); a run that stops
    leaves the old version in place.  Without a complete listing the table stays as it is.
    """
    pages = read_table(spark, base_dir, "listing_pages")
    objects, resp = read_table(spark, base_dir, "objects"), read_table(spark, base_dir, "api_responses")
    latest = listing.complete_listings(pages).where("complete").agg(F.max("listing_id")).first()[0]
    listed = listing.complete_id_sets(pages, [latest]).select("object_id")
    if latest is None:
        return refresh_actions(objects, resp, listed).limit(0)
    versions.publish(refreshed_objects(objects, resp, listed), target or f"{catalogue_dir(spark, base_dir)}/objects_refreshed")
    return refresh_actions(objects, resp, listed)


def collection_refresh_run(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """End-to-end refresh of the catalogue, reporting the models' key tests.

    1. list ids and cut the latest run's sample in listing order,
    2. take that run's logged responses for the sampled ids as the fetch result,
    3. load the raw objects and departments tables (full refresh),
    4. build the four models on the loaded tables, publish them and run their key tests.

    The two raw tables and the four models are Parquet tables under ``target`` (default: a
    new folder of this run), named ``objects``, ``departments`` and after the models.
    """
    target = target or new_run_dir(spark, "refresh")
    pages = read_table(spark, base_dir, "listing_pages")
    runs = read_table(spark, base_dir, "fetch_runs")
    resp = read_table(spark, base_dir, "api_responses")
    run = F.broadcast(_select_run(runs, None).select("run_id", "listing_id", "sample_size"))
    positions = listing.listing_positions(pages.join(run.select("listing_id"), "listing_id", "left_semi"))
    sample = (positions.join(run, "listing_id")
              .where(F.col("sample_size").isNull() | (F.col("pos") < F.col("sample_size")))
              .select("run_id", "object_id").distinct())
    fetched = resp.join(run.select("run_id"), "run_id", "left_semi").join(sample, ["run_id", "object_id"], "left_semi")
    records = run_records(fetched, runs.join(run.select("run_id"), "run_id", "left_semi"))
    objects = sinks.full_refresh(records.select(*OBJECT_COLUMNS), path=f"{target}/objects")
    departments = sinks.full_refresh(clean_departments(read_table(spark, base_dir, "departments")),
                                     path=f"{target}/departments")
    raw_departments = departments.select("departmentId", F.col("departmentName").alias("displayName"))
    published = {name: sinks.full_refresh(model, path=f"{target}/{name}")
                 for name, model in models.build_models(raw_departments, objects).items()}
    return models.build_key_test_report(published)


# ----------------------------------------------------------------------------- refetch planning

# Fixed reference time and age limit of the staleness report.
STALE_AS_OF = "2026-07-01 00:00:00"
STALE_AFTER_DAYS = 90


def never_fetched_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the latest valid listing that no run has fetched successfully, with their first position."""
    pages = read_table(spark, base_dir, "listing_pages")
    listed = (listing.first_listed_ids(pages, n=None)
              .groupBy("listing_id", "object_id").agg(F.min("pos").alias("pos")))
    ok = (responses.ok_responses(read_table(spark, base_dir, "api_responses")
                                 .select("object_id", "http_status", "body"))
          .select("object_id").distinct())
    return listed.join(ok, "object_id", "left_anti").select("listing_id", "object_id", "pos")


def stale_object_records(spark: SparkSession, base_dir: str, as_of: str = STALE_AS_OF,
                         max_age_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Objects whose newest OK response was requested more than ``max_age_days`` before ``as_of``."""
    latest = responses.latest_ok_responses(read_table(spark, base_dir, "api_responses"))
    limit = F.timestamp_add("DAY", F.lit(-max_age_days), F.lit(as_of).cast("timestamp_ntz"))
    return (latest.where(F.col("requested_at") < limit)
            .select("object_id", F.col("requested_at").alias("last_ok_requested_at"), "run_id"))
