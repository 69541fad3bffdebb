"""Reissued sheets equal the single-date report functions on what was known then and is known now."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shelflake.operators import sales
from shelflake.operators.events import PURCHASE, explode_items, filter_event_type, item_lines
from shelflake.plans.report import reissue_reports
from shelflake.sources.tables import read_named


def rounded(df):
    return [tuple(round(v, 2) if isinstance(v, float) else v for v in row) for row in df.collect()]


def test_changed_sheets_are_found_and_saved_anew(spark, odd_dir, scratch):
    dates = [dt.date(2026, 3, d) for d in (1, 9, 10, 11, 12)]
    events = read_named(spark, odd_dir, "store_events").where(F.col("business_date").isin(dates) | F.col("business_date").isNull())
    # All events of one date come late, those of the first date never do.
    late = F.when(F.col("business_date") == dates[3], F.lit(dt.datetime(2026, 3, 12, 1))).when(
        F.col("business_date") == dates[0], F.lit(dt.datetime(2026, 3, 1))).otherwise(F.col("ingest_ts"))
    events = events.withColumn("ingest_ts", late)
    books = read_named(spark, odd_dir, "books")
    lines = item_lines(explode_items(filter_event_type(events, PURCHASE), "ingest_ts"), "ingest_ts")
    expected, fresh = {}, {}
    for day in dates:
        known = lines.where(F.col("ingest_ts") < F.lit(dt.datetime.combine(day + dt.timedelta(1), dt.time())))
        for name, sheet in (("Total Sales Today", lambda x: sales.total_sales(x, day)),
                            ("Sales Over Time", lambda x: sales.store_sales_trailing(x, day)),
                            ("Top 3 Books Today", lambda x: sales.top_books(x, day)),
                            ("Top Authors 7 Days", lambda x: sales.top_authors(x, books, day))):
            old, new = rounded(sheet(known)), rounded(sheet(lines))
            if set(old) != set(new):
                expected[day, name] = (len(set(old) - set(new)), len(set(new) - set(old)))
                fresh[day, name] = set(new)
    for run in ("first", "again"):
        got = reissue_reports(spark, events, books, f"{scratch}/reports", f"{scratch}/{run}").collect()
        assert {(r.report_date, r.sheet): (r.removed_rows, r.added_rows) for r in got} == expected
        folders = {(day, name): f"{scratch}/reports/report_date={day}/{name.lower().replace(' ', '_')}" for day, name in fresh}
        assert {k: set(rounded(spark.read.parquet(path))) for k, path in folders.items()} == fresh
        assert sum(len(os.listdir(f"{scratch}/reports/{d}")) for d in os.listdir(f"{scratch}/reports")) == len(fresh)
    assert (dates[3], "Total Sales Today") in expected and not any(day == dates[0] for day, _ in expected)
    on_time = events.withColumn("ingest_ts", F.col("business_date").cast("timestamp"))
    assert reissue_reports(spark, on_time, books, f"{scratch}/none", f"{scratch}/work").count() == 0
    assert not os.path.exists(f"{scratch}/none")
