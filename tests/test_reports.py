"""Reports checked against small tables worked out by hand, and against reference SQL over stored ones."""

import datetime

import pytest

from cairn.operators import catalogue as catalogue_ops
from cairn.operators import sales as sales_ops
from cairn.operators import warehouse as warehouse_ops
from cairn.plans import catalogue, sales, warehouse
from tests.oracle import assert_same_rows


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_price_history_follows_each_name(spark):
    stored = spark.createDataFrame([("kiln", 9.0), ("Kiln", 4.0)], "name string, price double")
    changes = spark.createDataFrame(
        [(3, "store", "kiln", 9.0), (5, "remove", "kiln", None), (6, "remove", "kiln", None), (8, "store", "kiln", 7.5),
         (4, "remove", "loom", None), (9, "paint", "Kiln", 1.0), (7, "store", "vise", None)],
        "seq bigint, action string, name string, price double")
    assert _rows(catalogue_ops.price_history(stored, changes)) == sorted([
        ("kiln", None, 3, 9.0), ("kiln", 3, 5, 9.0), ("kiln", 8, None, 7.5), ("Kiln", None, None, 4.0),
        ("vise", 7, None, None)], key=repr)


def test_client_profiles_count_unknown_products_but_not_as_spending(spark):
    facts = spark.createDataFrame(
        [("s1", "ann", "p1", "2021-02-30"), ("s2", "ann", "p1", "2021-03-01"), ("s3", "ann", "gone", "2020-12-31x"),
         ("s4", "ann", None, "2022-01-05"), ("s5", "ann", "p2", None), ("s6", "ann", "p3", "21-1-1"),
         ("s7", "bo", None, None), ("s8", None, "p1", "2021-01-01")],
        "sale_id string, client_id string, product_id string, sale_date string")
    products = spark.createDataFrame([("p1", 100, "c1"), ("p2", None, "c2"), ("p3", 5, "c3")],
                                     "product_id string, price bigint, category_id string")
    categories = spark.createDataFrame([("c1", "toys"), ("c2", "art"), ("c3", "art")], "category_id string, category_name string")
    day = datetime.date
    assert _rows(warehouse_ops.client_profiles(facts, products, categories)) == [
        ("ann", 6, 4, 205, "art", day(2021, 3, 1), day(2022, 1, 5)), ("bo", 1, 0, 0, None, None, None)]


def test_store_months_compare_with_the_calendar_month_before(spark):
    at = datetime.datetime
    rows = [(at(2020, 12, 31, 23, 59), "x", 10, "b"), (at(2021, 1, 1), "x", 4, "b"), (at(2021, 1, 2), "x", 2, "a"),
            (at(2021, 1, 3), "y", 18, "c"), (at(2021, 3, 1), "x", 0, "c")]
    months = sales_ops.store_months(spark.createDataFrame(rows, "ts timestamp_ntz, store string, price bigint, product string"))
    day = datetime.date
    assert _rows(months) == [
        ("x", day(2020, 12, 1), 1, 10, 1.0, 10, "b"), ("x", day(2021, 1, 1), 2, 6, 0.25, -4, "a"),
        ("x", day(2021, 3, 1), 1, 0, None, 0, "c"), ("y", day(2021, 1, 1), 1, 18, 0.75, 18, "c")]


@pytest.mark.parametrize("query,sql", [
    (catalogue.price_history, catalogue.PRICE_HISTORY_SQL),
    (warehouse.client_profiles, warehouse.CLIENT_PROFILES_SQL),
    (sales.store_month_report, sales.STORE_MONTHS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), data_dir, sql)
