"""Streams survive restarts without double counting; the store round-trips."""

import datetime as dt
import os

from niaga import schemas
from niaga.operators import customers, documents
from niaga.plans import loads
from niaga.session import fresh_folder
from niaga.sources.tables import Tables, conform
from niaga.streaming import inbox, revenue


def test_monthly_revenue_stream_restarts(spark, data_root):
    lines = Tables(spark, f"{data_root}/sf0.001").invoice_lines
    base = fresh_folder(spark, "stream-test")
    src = f"{base}/src"
    parts = lines.randomSplit([0.5, 0.5], seed=1)
    parts[0].write.parquet(f"{src}/a")
    q = revenue.stream_monthly_revenue(revenue.sales_stream(spark, src + "/a"), f"{base}/out", f"{base}/ck")
    q.awaitTermination()
    # Restart on a folder holding both halves: the checkpoint of a new source starts clean,
    # so stream the whole folder with one checkpoint, in two steps.
    os.makedirs(f"{base}/all", exist_ok=True)
    parts[0].write.parquet(f"{base}/all/p0")
    q = revenue.stream_monthly_revenue(revenue.sales_stream(spark, f"{base}/all/*"), f"{base}/out2", f"{base}/ck2")
    q.awaitTermination()
    parts[1].write.parquet(f"{base}/all/p1")
    q = revenue.stream_monthly_revenue(revenue.sales_stream(spark, f"{base}/all/*"), f"{base}/out2", f"{base}/ck2")
    q.awaitTermination()
    got = {(r.channel, r.year, r.month): (r.lines, r.amount_million) for r in
           revenue.monthly_revenue(spark, f"{base}/out2").collect()}
    want = {(r.channel, r.year, r.month): (r.lines, r.amount_million) for r in
            revenue.finish_monthly(revenue.monthly_state(lines)).collect()}
    assert got == want


def test_inbox_accepts_each_name_once(spark, data_root):
    listing = Tables(spark, f"{data_root}/sf0.01").inbox_files
    base = fresh_folder(spark, "inbox-test")
    listing.limit(4).write.parquet(f"{base}/in/a")
    q = inbox.ingest_inbox(spark, inbox.listing_stream(spark, f"{base}/in/*"), f"{base}/acc", f"{base}/ck")
    q.awaitTermination()
    listing.write.parquet(f"{base}/in/b")
    q = inbox.ingest_inbox(spark, inbox.listing_stream(spark, f"{base}/in/*"), f"{base}/acc", f"{base}/ck")
    q.awaitTermination()
    acc = inbox.accepted_files(spark, f"{base}/acc")
    assert acc.count() == acc.select("folder", "file_name").distinct().count()
    names = {r.file_name for r in acc.collect()}
    assert not any(n.startswith("~$") or not n.lower().endswith(".xlsx") for n in names)


def test_inbox_archives_existing_files(spark):
    base = fresh_folder(spark, "archive-test")
    os.makedirs(f"{base}/up", exist_ok=True)
    with open(f"{base}/up/daily_1.xlsx", "wb") as f:
        f.write(b"not really a workbook, made up for this test")
    rows = [(1, "daily_1.xlsx", f"{base}/up", dt.datetime(2021, 1, 1), 10),
            (2, "daily_1.xlsx", f"{base}/up", dt.datetime(2021, 1, 2), 10),
            (3, "missing.xlsx", f"{base}/up", dt.datetime(2021, 1, 1), 10)]
    spark.createDataFrame(rows, schemas.INBOX).write.parquet(f"{base}/in/a")
    q = inbox.ingest_inbox(spark, inbox.listing_stream(spark, f"{base}/in/*"), f"{base}/acc", f"{base}/ck",
                           archive_dir=f"{base}/archive")
    q.awaitTermination()
    assert sorted(r.file_id for r in inbox.accepted_files(spark, f"{base}/acc").collect()) == [1, 3]
    assert os.listdir(f"{base}/archive") == ["1_daily_1.xlsx"] or sorted(
        n for n in os.listdir(f"{base}/archive") if not n.startswith(".")) == ["1_daily_1.xlsx"]
    assert os.path.exists(f"{base}/up/daily_1.xlsx")


def test_inbox_keeps_the_earliest_upload_however_batches_fall(spark):
    """A made-up listing whose first batch has no workbook and whose last has the earliest upload."""
    base = fresh_folder(spark, "inbox-test")
    day = lambda d: dt.datetime(2021, 1, d)
    batches = [[(1, "notes.txt", "up", day(1), 1)], [(2, "daily_1.xlsx", "up", day(5), 1), (3, "daily_2.xlsx", "up", day(5), 1)],
               [(4, "daily_1.xlsx", "up", day(3), 1), (5, "daily_2.xlsx", "up", day(6), 1)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.INBOX).write.parquet(f"{base}/in/{i}")
        inbox.ingest_inbox(spark, inbox.listing_stream(spark, f"{base}/in/*"), f"{base}/acc", f"{base}/ck").awaitTermination()
        assert inbox.accepted_files(spark, f"{base}/acc").count() == (2 if i else 0)
    assert sorted(r.file_id for r in inbox.accepted_files(spark, f"{base}/acc").collect()) == [3, 4]
    assert sorted(r.file_id for r in inbox.stored_uploads(spark, f"{base}/acc").collect()) == [2, 3, 4]


def made_up_lines(spark, rows):
    """Sales lines from (channel, customer, invoice date, load date, city)."""
    kinds = "channel string, customer_id string, customer_name string, invoice_date date, system_date date, city string"
    return conform(spark.createDataFrame([(c, n, n, i, s, city) for c, n, i, s, city in rows], kinds), schemas.SALES)
