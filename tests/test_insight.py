"""The demand forecast beats repeating last week, and a whole business day leaves consistent tables."""

import datetime as dt

from pyspark.sql import functions as F

from shelflake.operators.demand import demand_forecast
from shelflake.plans.insight import LAST_KNOWN_DATE, book_demand_forecast
from shelflake.schemas import SILVER_LINES
from shelflake.sources.tables import read_named
from tests.helpers import scale_dir


def test_forecast_beats_last_week_and_ignores_the_future(spark):
    tables = scale_dir("sf0.01")
    rows = {(r.store_id, r.isbn): r for r in book_demand_forecast(spark, tables).collect()}
    sales = read_named(spark, tables, "sales_items").where("store_id IS NOT NULL AND isbn IS NOT NULL")
    day = F.col("business_date")
    last_week = sales.where((day > LAST_KNOWN_DATE - dt.timedelta(7)) & (day <= LAST_KNOWN_DATE))
    naive = {(r[0], r[1]): r[2] or 0 for r in last_week.groupBy("store_id", "isbn").agg(F.sum("quantity")).collect()}
    error = sum((r.forecast_units - r.actual_units) ** 2 for r in rows.values())
    assert error <= 0.8 * sum((naive.get(k, 0) - r.actual_units) ** 2 for k, r in rows.items())
    blind = demand_forecast(sales.where(day <= LAST_KNOWN_DATE), LAST_KNOWN_DATE).collect()
    assert {(r.store_id, r.isbn): round(r.forecast_units, 9) for r in blind} == {
        k: round(r.forecast_units, 9) for k, r in rows.items()}
    assert all(r.actual_units == 0 for r in blind)


def test_forecast_of_no_sales_is_empty(spark):
    assert demand_forecast(spark.createDataFrame([], SILVER_LINES), LAST_KNOWN_DATE).count() == 0
