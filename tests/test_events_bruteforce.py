"""Bronze parsing and the quarantine against a plain-Python decoder of the same rules."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from shelflake.operators.events import bronze_events, unparseable_messages
from shelflake.sources.tables import read_named

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
STRING_FIELDS = ("event_type", "timestamp", "store_id", "store_name", "customer_id")


def _reject_constant(name):
    raise ValueError(name)


def decode(value):
    """The message as a dict, or None when it is not one well-formed UTF-8 JSON object."""
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"), parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def event_time(text):
    if not isinstance(text, str) or not ISO.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def _number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None


def _text(v):
    return v if isinstance(v, str) else None


def expected_row(message):
    obj = decode(message["value"]) or {}
    items = obj.get("items")
    if isinstance(items, list):
        items = tuple(None if not isinstance(x, dict) else
                      (_text(x.get("isbn")), _text(x.get("title")), _text(x.get("genre")),
                       _number(x.get("price")), _int(x.get("quantity"))) for x in items)
    else:
        items = None
    ts = event_time(obj.get("timestamp"))
    loyalty = obj.get("loyalty_member")
    return tuple(_text(obj.get(f)) for f in STRING_FIELDS) + (
        items, _number(obj.get("total_amount")), _text(obj.get("payment_method")),
        loyalty if isinstance(loyalty, bool) else None, message["offset"], ts, ts.date() if ts else None)


def expected_reason(message):
    obj = decode(message["value"])
    if obj is None:
        return "no_payload"
    return None if event_time(obj.get("timestamp")) else "bad_timestamp"


def _row_key(row):
    return repr(row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bronze_rows_match_python_decoder(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    messages = pq.read_table(os.path.join(tables_dir, "event_messages.parquet"),
                             columns=["offset", "value"]).to_pylist()
    want = sorted((expected_row(m) for m in messages), key=_row_key)
    got_rows = bronze_events(read_named(spark, tables_dir, "event_messages")).drop("ingest_ts").collect()
    got = []
    for r in got_rows:
        items = None if r["items"] is None else tuple(None if x is None else tuple(x) for x in r["items"])
        ts = r["event_ts"]
        got.append(tuple(r[f] for f in STRING_FIELDS) + (
            items, r["total_amount"], r["payment_method"], r["loyalty_member"], r["kafka_offset"],
            ts.replace(tzinfo=None) if ts else None, r["business_date"]))
    got.sort(key=_row_key)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_python_decoder(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    messages = pq.read_table(os.path.join(tables_dir, "event_messages.parquet"),
                             columns=["partition", "offset", "value"]).to_pylist()
    want = sorted((m["partition"], m["offset"], expected_reason(m)) for m in messages if expected_reason(m))
    got = sorted(map(tuple, unparseable_messages(read_named(spark, tables_dir, "event_messages")).collect()))
    assert got == want
