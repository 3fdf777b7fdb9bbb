import datetime

import pytest

from cairn.operators import sales as sales_ops
from cairn.plans import sales
from cairn.sources import logs, text
from tests.oracle import assert_same_rows


def test_search_quarantine_keeps_every_rejected_line(spark):
    lines = spark.createDataFrame(
        [("f", 1, "30_02_2020_10_30 ip q"), ("f", 2, "01_03_2020_25_00 ip q"), ("f", 3, ""),
         ("f", 4, "2020-03-01 ip q"), ("f", 5, "01_03_2020_10_30 ip"), ("f", 6, "01_03_2020_10_30 ip a\t")],
        "file_name string, line_no bigint, line string")
    parsed = logs.parse_search_lines(lines)
    assert logs.quarantined_rows(parsed).count() == 5
    assert [r.keywords for r in logs.read_searches(lines).collect()] == [["a"]]


def test_revenue_small_case(spark):
    rows = [(datetime.datetime(2019, 5, 1), "s", 5, "pen", "office"), (datetime.datetime(2019, 6, 1), "s", 5, "pen", "office"),
            (datetime.datetime(2020, 1, 1), "s", 900, "desk", "office"),
            (datetime.datetime(2019, 1, 1), "s", 2_000_000_000, "yacht", "boats"),
            (datetime.datetime(2019, 12, 31, 23, 59), "s", 2_000_000_000, "ketch", "boats")]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, store string, price bigint, product string, category string")
    assert sales_ops.revenue_for_year(df, 2019).collect()[0].revenue == 4_000_000_010
    assert sales_ops.revenue_for_year(df, 1990).collect()[0].revenue == 0
    assert dict(sales_ops.revenue_by_category(df).collect()) == {"office": 910, "boats": 4_000_000_000}
    assert {r.category: r.product for r in sales_ops.best_seller_by_category(df).collect()} == {"office": "pen", "boats": "ketch"}


@pytest.mark.parametrize("query,sql", [
    (sales.read_sales, sales.READ_SALES_SQL),
    (sales.revenue_for_year, sales.REVENUE_2019_SQL),
    (sales.revenue_by_year, sales.REVENUE_BY_YEAR_SQL),
    (sales.revenue_by_category, sales.REVENUE_BY_CATEGORY_SQL),
    (sales.best_seller_by_category, sales.BEST_SELLER_SQL),
    (sales.write_pairs_text, sales.REVENUE_PAIRS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), data_dir, sql)
