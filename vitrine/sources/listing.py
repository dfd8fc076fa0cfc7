"""Id listing snapshots.

The listing endpoint is fetched page by page; each fetched page is one row of
``listing_pages`` holding an array of object ids.  A snapshot's listing order is
(page number, position inside the page).  Failed attempts and repeated fetches of
a page are stored next to the good one.

Positions are computed without ranking a whole snapshot in one task: a window over
the (small) page table gives each page its offset, and the ids are then exploded
page by page in parallel, so ``pos = page offset + index in page``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _good_attempts(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("http_status") == 200) & F.col("object_ids").isNotNull())


def chosen_pages(pages: DataFrame) -> DataFrame:
    """Per (listing_id, page_no) the successful attempt with the latest ``fetched_at``.

    Exact repeats collapse; remaining ties are broken by the longer, then larger, id array
    so the choice is deterministic.
    """
    w = Window.partitionBy("listing_id", "page_no").orderBy(
        F.col("fetched_at").desc(), F.size("object_ids").desc(), F.col("object_ids").desc())
    return (_good_attempts(pages)
            .select("listing_id", "page_no", "fetched_at", "object_ids")
            .withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").drop("_rn"))


def failed_attempts(pages: DataFrame) -> DataFrame:
    """Every page fetch attempt that did not deliver ids."""
    return pages.where(~((F.col("http_status") == 200) & F.col("object_ids").isNotNull())) \
        .select("listing_id", "page_no", "fetched_at", "http_status")


def rejected_listings(pages: DataFrame) -> DataFrame:
    """Listings with a page that has no successful fetch, with the count of such pages."""
    per_page = pages.groupBy("listing_id", "page_no").agg(
        F.max(((F.col("http_status") == 200) & F.col("object_ids").isNotNull()).cast("int")).alias("ok"))
    return (per_page.where("ok = 0").groupBy("listing_id")
            .agg(F.count("*").alias("failed_pages"), F.min("page_no").alias("first_failed_page")))


def page_offsets(chosen: DataFrame) -> DataFrame:
    """(listing_id, page_no, offset, n): the position of each chosen page's first id."""
    w = (Window.partitionBy("listing_id").orderBy("page_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sized = chosen.select("listing_id", "page_no", F.size("object_ids").alias("n"))
    return sized.withColumn("offset", F.sum("n").over(w) - F.col("n"))


def page_summary(pages: DataFrame) -> DataFrame:
    """One row per (listing_id, page_no): the chosen successful attempt's ids (NULL if none)
    and whether the page ever succeeded, from a single aggregation.

    The chosen attempt is the successful one with the latest ``fetched_at`` (then the
    longer, then larger, id array), as in :func:`chosen_pages`.
    """
    good = (F.col("http_status") == 200) & F.col("object_ids").isNotNull()
    rank = F.when(good, F.struct("fetched_at", F.size("object_ids"), "object_ids"))
    return pages.groupBy("listing_id", "page_no").agg(
        F.max(good.cast("int")).alias("ok"), F.max_by("object_ids", rank).alias("object_ids"),
        # Attempts tied on time and size have equal sizes, so the size needs no array in its order.
        F.coalesce(F.max(F.when(good, F.struct("fetched_at", F.size("object_ids"))))
                   .getField("col2"), F.lit(0)).alias("n"))


def complete_listings(pages: DataFrame) -> DataFrame:
    """One row per listing: (listing_id, complete), complete if every page has a successful fetch."""
    good = F.coalesce((F.col("http_status") == 200) & F.col("object_ids").isNotNull(), F.lit(False))
    fetched = pages.groupBy("listing_id", "page_no").agg(F.max(good).alias("good"))
    return fetched.groupBy("listing_id").agg(F.min("good").alias("complete"))


def complete_id_sets(pages: DataFrame, listing_ids: list[int]) -> DataFrame:
    """Distinct (listing_id, object_id) of each page's latest successful fetch, of all fetches tied for it."""
    good = pages.where(F.col("listing_id").isin(listing_ids) & (F.col("http_status") == 200) & F.col("object_ids").isNotNull())
    latest = good.groupBy("listing_id", "page_no").agg(F.max("fetched_at").alias("fetched_at"))
    return (good.join(latest, ["listing_id", "page_no", "fetched_at"], "left_semi")
            .select("listing_id", F.explode("object_ids").alias("object_id")).where("object_id is not null").distinct())


def order_breaks(pages: DataFrame) -> DataFrame:
    """(listing_id, pos, object_id, previous_object_id) where an id is not greater than the one before it.

    Positions are those of :func:`listing_positions`.  Ids are compared inside their page's array; only
    the last id of the page before is needed besides, so no id is sorted or shuffled on its own.
    """
    ids = F.col("object_ids")
    neighbours = F.transform(ids, lambda x, i: F.struct(i.alias("i"), x.alias("object_id"), F.get(ids, i - 1).alias("previous")))
    per_page = page_summary(pages).select(
        "listing_id", "page_no", "n", "ok", F.get(ids, F.lit(0)).alias("first"),
        F.when(F.col("n") > 0, F.struct(F.get(ids, F.col("n") - 1).alias("id"))).alias("last"),
        F.filter(neighbours, lambda x: x["object_id"] <= x["previous"]).alias("inside"))
    earlier = (Window.partitionBy("listing_id").orderBy("page_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = per_page.select(
        "listing_id", "first", "inside", F.min("ok").over(Window.partitionBy("listing_id")).alias("valid"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
        F.last("last", ignorenulls=True).over(earlier)["id"].alias("before"))
    across = F.when(F.col("first") <= F.col("before"),
                    F.struct(F.lit(0).alias("i"), F.col("first").alias("object_id"), F.col("before").alias("previous")))
    breaks = F.concat(F.array_compact(F.array(across)), F.col("inside"))
    return (placed.where("valid = 1").select("listing_id", "offset", F.explode(breaks).alias("b"))
            .select("listing_id", (F.col("offset") + F.col("b.i")).alias("pos"), "b.object_id",
                    F.col("b.previous").alias("previous_object_id")))


def listing_positions(pages: DataFrame, reject_invalid: bool = True,
                      listing_id: int | None = None, limit: int | None = None) -> DataFrame:
    """One row per listed position: (listing_id, pos, object_id).

    ``pos`` is the 0-based rank in listing order over the whole snapshot.  Repeated ids
    keep every position.  With ``reject_invalid`` a listing with a page lacking any
    successful fetch yields no rows.  ``limit`` keeps positions ``pos < limit`` and
    skips pages that start at or after it before their ids are expanded.

    Plan: one aggregation per page, a window over the narrow page rows (page offset
    and listing validity; never over ids), a join back by page, and a parallel
    explode of each page's ids.
    """
    if listing_id is not None:
        pages = pages.where(F.col("listing_id") == F.lit(listing_id))
    summary = page_summary(pages)
    cumulative = (Window.partitionBy("listing_id").orderBy("page_no")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The narrow branch reads only the sizes, so the id arrays are pruned from its aggregation.
    narrow = summary.select("listing_id", "page_no", "n", "ok").select(
        "listing_id", "page_no",
        (F.sum("n").over(cumulative) - F.col("n")).alias("offset"),
        F.min("ok").over(Window.partitionBy("listing_id")).alias("listing_ok"))
    if reject_invalid:
        narrow = narrow.where(F.col("listing_ok") == 1)
    if limit is not None:
        narrow = narrow.where(F.col("offset") < F.lit(limit))
    ids = summary.where(F.col("ok") == 1).select("listing_id", "page_no", "object_ids")
    with_ids = ids.join(narrow.select("listing_id", "page_no", "offset"), ["listing_id", "page_no"])
    exploded = with_ids.select("listing_id", "offset", F.posexplode("object_ids").alias("idx", "object_id"))
    out = exploded.select("listing_id", (F.col("offset") + F.col("idx")).cast("bigint").alias("pos"), "object_id")
    if limit is not None:
        out = out.where(F.col("pos") < F.lit(limit))
    return out


def first_listed_ids(pages: DataFrame, listing_id: int | None = None, n: int | None = 5000) -> DataFrame:
    """The first ``n`` positions of a listing in listing order (``n=None`` keeps all).

    Without ``listing_id`` the latest (largest) listing is used; it is resolved inside
    the plan by a join, not on the driver.
    """
    if listing_id is not None:
        return listing_positions(pages, listing_id=listing_id, limit=n)
    latest = F.broadcast(pages.agg(F.max("listing_id").alias("listing_id")))
    scoped = pages.join(latest, "listing_id", "left_semi")
    return listing_positions(scoped, limit=n)


def listing_id_sets(pages: DataFrame, listing_ids: list[int]) -> DataFrame:
    """Distinct (listing_id, object_id) over the chosen pages of the given listings."""
    chosen = chosen_pages(pages.where(F.col("listing_id").isin(listing_ids)))
    return chosen.select("listing_id", F.explode("object_ids").alias("object_id")).distinct()


def listing_changes(pages: DataFrame, old_listing: int = 1, new_listing: int = 2) -> DataFrame:
    """Ids present in exactly one of two snapshots: ``added`` (new only) or ``removed`` (old only)."""
    chosen = chosen_pages(pages.where(F.col("listing_id").isin(old_listing, new_listing)))
    ids = chosen.select("listing_id", F.explode("object_ids").alias("object_id"))
    flags = ids.groupBy("object_id").agg(
        F.max((F.col("listing_id") == old_listing).cast("int")).alias("in_old"),
        F.max((F.col("listing_id") == new_listing).cast("int")).alias("in_new"))
    return (flags.where(F.col("in_old") != F.col("in_new"))
            .select("object_id", F.when(F.col("in_new") == 1, "added").otherwise("removed").alias("change")))


def ids_from_listing_body(bodies: DataFrame, column: str = "body") -> DataFrame:
    """(pos, object_id) from raw bodies of the listing endpoint (``{"total": n, "objectIDs": [...]}``).

    A body without an ``objectIDs`` array raises at run time instead of silently
    yielding an empty listing.
    """
    ids = F.from_json(column, "struct<total: bigint, objectIDs: array<bigint>>").getField("objectIDs")
    checked = F.when(ids.isNotNull(), ids).otherwise(F.raise_error(F.lit("listing body has no objectIDs array")))
    return bodies.select(F.posexplode(checked).alias("pos", "object_id"))
