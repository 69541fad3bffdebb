"""Compaction changes how many files are read, never which rows."""

import datetime as dt
import os

import pytest
from shelflake.sources import compaction
from shelflake.sources.tables import read_named, read_table

DRAIN = {"availableNow": True}
LAST = dt.date(2026, 3, 21)


def same(a, b):
    return a.count() == b.count() and a.select(*b.columns).exceptAll(b).count() == 0


def all_files(folder):
    return {os.path.join(root, f) for root, _, files in os.walk(folder) for f in files}


def test_large_dates_get_several_files_and_wrong_copies_are_refused(spark, small_dir, scratch, monkeypatch):
    events = read_named(spark, small_dir, "store_events")
    events.repartition(3).write.partitionBy("business_date").parquet(f"{scratch}/t")
    monkeypatch.setattr(compaction, "_contents", lambda table: object())
    with pytest.raises(RuntimeError):
        compaction.compact_closed_dates(spark, f"{scratch}/t", LAST, f"{scratch}/c")
    assert same(compaction.read_compacted(spark, f"{scratch}/t", f"{scratch}/c"), events)
    monkeypatch.undo()
    rows = compaction.compact_closed_dates(spark, f"{scratch}/t", LAST, f"{scratch}/c", file_bytes=12_000).collect()
    assert any(r.files_after > 1 for r in rows if r.business_date and r.business_date <= LAST)
    assert same(compaction.read_compacted(spark, f"{scratch}/t", f"{scratch}/c"), events)
