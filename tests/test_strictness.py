"""Odd messages, amounts, prices and targets that a job must refuse or read exactly."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelflake.functions.catalog import resolve_price
from shelflake.operators import audit
from shelflake.operators.events import bronze_events, unparseable_messages
from shelflake.schemas import EVENT_MESSAGES, STORE_EVENTS
from shelflake.sources.tables import write_snapshot

# Store events made up for the test; some are corrupted on purpose.
GOOD = '{"store_id":"a","timestamp":"2026-03-10T09:00:00","total_amount":1.5,"items":[{"isbn":"x","quantity":2}]}'
BROKEN = [GOOD + " trailing", GOOD + GOOD, GOOD + "}", GOOD + "," + GOOD, GOOD + "], [", f"[{GOOD}]", GOOD[:-9], "42", "null", " ",
          GOOD + ',"b":1', '1,"payload":' + GOOD, GOOD + ',"payload":' + GOOD, GOOD + ',{"_mark":1}', GOOD + ',{"_mark":1}]']


def messages(spark, values):
    now = dt.datetime(2026, 3, 10)
    return spark.createDataFrame([("t", 0, i, now, 0, None, bytearray(v.encode())) for i, v in enumerate(values)], EVENT_MESSAGES)


def test_only_one_whole_json_object_is_an_event(spark):
    raw = messages(spark, [GOOD, *BROKEN])
    assert {r["kafka_offset"]: r["store_id"] for r in bronze_events(raw).collect()} == {
        i: None if i else "a" for i in range(len(BROKEN) + 1)}
    assert {tuple(r) for r in unparseable_messages(raw).collect()} == {
        (0, i + 1, "no_payload") for i in range(len(BROKEN))}


def test_fields_and_items_of_the_wrong_type_are_null(spark):
    raw = messages(spark, ['{"store_id":42,"store_name":{"a":1},"customer_id":[1],"event_type":"purchase","total_amount":"1"}',
                           '{"store_id":"b","items":[{"isbn":"x","quantity":1},7,{"isbn":5,"quantity":"2","title":"t"}]}',
                           r'{"store\u005fid":9,"customer\u005fid":"c","store_name":"a \"b\": 1","items":[{"title":{},"genre":"g"}]}'])
    first, second, escaped = bronze_events(raw).orderBy("kafka_offset").collect()
    assert (first["store_id"], first["store_name"], first["customer_id"], first["event_type"], first["total_amount"]) == (
        None, None, None, "purchase", None)
    assert second["store_id"] == "b"
    assert [i and (i["isbn"], i["title"], i["quantity"]) for i in second["items"]] == [("x", None, 1), None, (None, "t", None)]
    assert (escaped["store_id"], escaped["customer_id"], escaped["store_name"]) == (None, "c", 'a "b": 1')
    assert [(i["title"], i["genre"]) for i in escaped["items"]] == [(None, "g")]


def test_very_large_wrong_totals_are_listed(spark):
    def event(price, total, offset):
        return ("purchase", None, None, None, None, [("a", "t", "g", price, 1)], total, None, None, offset, None, None, None)
    bronze = spark.createDataFrame([event(1.0, 1e17, 1), event(1e17, 1.0, 2), event(1e17, 1e17, 3), event(1e40, 1e41, 4),
                                    event(1e40, 1e40, 5)], STORE_EVENTS)
    assert {r["kafka_offset"] for r in audit.basket_total_mismatches(bronze).collect()} == {1, 2, 4}


def test_prices_that_are_no_plain_numbers_fall_back(spark):
    rows = spark.createDataFrame([(t,) for t in ("NaN", "Infinity", "12.5d", "1f", "12.50", " 7 ", "-1", "1e999", None)], "t string")
    price = {r[0]: r[1] for r in rows.select("t", resolve_price(F.col("t"), F.lit("Fiction"), F.lit("978"))).collect()}
    assert (price["12.50"], price[" 7 "], price["-1"]) == (12.5, 7.0, -1.0)
    assert len({price[t] for t in ("NaN", "Infinity", "12.5d", "1f", "1e999", None)}) == 1


@pytest.mark.parametrize("name", ["my lake", "100%25", "café"])
def test_an_input_is_never_overwritten(spark, scratch, name):
    path = os.path.join(scratch, name)
    spark.range(3).write.parquet(path)
    for target in (path, f"file://{path}", scratch):
        with pytest.raises(ValueError):
            write_snapshot(spark.read.parquet(path), target)
    assert spark.read.parquet(path).count() == 3
