"""The saved report sheets hold the rows of their metrics, and a preview shows rows of its table."""

import pytest

from shelflake.plans import exploration, report
from shelflake.sources.tables import read_named
from tests.helpers import assert_same_rows, duckdb_rows, scale_dir

SHEET_SQL = dict(zip(report.SHEETS, (
    report.TOTAL_SALES_FOR_DATE_SQL, report.STORE_SALES_TRAILING_WEEK_SQL, report.TOP_BOOKS_FOR_DATE_SQL,
    report.BIGGEST_POPULARITY_INCREASE_SQL, report.BIGGEST_POPULARITY_DECREASE_SQL,
    report.TOP_AUTHORS_TRAILING_WEEK_SQL)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_saved_sheets_match_their_metrics(spark, tmp_path, scale):
    tables = scale_dir(scale)
    report.daily_eod_report(spark, tables, out_root=str(tmp_path / "report"))
    for sheet, sql in SHEET_SQL.items():
        folder = tmp_path / "report" / f"report_date={report.REPORT_DATE}" / report.sheet_folder(sheet)
        assert_same_rows(spark.read.parquet(str(folder)), duckdb_rows(tables, sql))


def test_preview_shows_rows_of_the_table(spark):
    tables = scale_dir("sf0.01")
    shown = exploration.table_preview(spark, tables)
    table = read_named(spark, tables, "sales_items")
    assert shown.columns == table.columns
    assert shown.count() > 0
    assert shown.exceptAll(table).count() == 0
