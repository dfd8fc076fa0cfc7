import datetime as dt

from vitrine.plans import ingest
from vitrine.session import new_run_dir
from vitrine.schemas import RAW_SCHEMAS


def test_failed_attempts_tell_whether_the_page_was_fetched(spark):
    folder, t = new_run_dir(spark, "pages"), [dt.datetime(2026, 1, d) for d in range(1, 4)]
    rows = [(1, 1, t[0], 500, None), (1, 1, t[0], 500, None), (1, 1, t[1], 200, []), (1, 2, t[0], 200, None), (1, 3, t[2], 200, [5])]
    spark.createDataFrame(rows, RAW_SCHEMAS["listing_pages"]).write.parquet(f"{folder}/listing_pages.parquet")
    got = ingest.failed_page_attempts(spark, folder).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, t[0], 500, True), (1, 2, t[0], 200, False)]
