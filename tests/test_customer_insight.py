"""Baskets, retention, demand and the till warehouse, against hand-worked cases and plain versions."""

import datetime
import itertools
import random

import pytest

from cairn.operators import baskets, demand, till_warehouse
from cairn.operators import warehouse as warehouse_ops
from cairn.plans import sales as plans
from cairn.plans import warehouse as warehouse_plans
from tests.oracle import assert_same_rows

day = datetime.date
LINES = "file_name string, line_no bigint, line string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("query,sql", [
    (warehouse_plans.client_retention, warehouse_plans.CLIENT_RETENTION_SQL),
    (plans.load_sales_warehouse, plans.WAREHOUSE_PRODUCTS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    assert assert_same_rows(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql) > 0


def test_retention_counts_clients_once_a_month(spark):
    sales = [("ann", "2020-11-30"), ("ann", "2020-11-30"), ("ann", "2021-01-01"), ("bo", "2020-11-02"), ("cy", "2021-01-31"),
             ("bo", "2021-02-30"), ("bo", None), (None, "2020-01-01"), ("Ann", "2021-1-01")]
    got = warehouse_ops.client_retention(spark.createDataFrame(sales, "client_id string, sale_date string"))
    assert _rows(got) == [(day(2020, 11, 1), 0, 2, 2, 1.0), (day(2020, 11, 1), 2, 2, 1, 0.5), (day(2021, 1, 1), 0, 1, 1, 1.0)]


def test_rules_equal_counting_every_set(spark):
    random.seed(4)
    held = {f"c{c}": set(random.sample("ABCDEFG", random.randint(1, 6))) for c in range(60)}
    sales = [(c, p) for c, products in held.items() for p in products] * 2 + [("c1", None), (None, "A")]
    sets, total = baskets.frequent_sets(spark.createDataFrame(sales, "client_id string, product_id string"), one_in=6)
    assert total == 60
    count = lambda items: sum(set(items) <= own for own in held.values())
    expected = {}
    for size in range(2, 8):
        for items in itertools.combinations("ABCDEFG", size):
            if count(items) >= 10:
                for p in items:
                    given = tuple(x for x in items if x != p)
                    confidence = count(items) / count(given)
                    expected[given, p] = (count(items), confidence, confidence / (count(p) / 60))
    got = {(tuple(r.given), r.product): (r.n_baskets, r.confidence, r.lift) for r in baskets.purchase_rules(sets, total).collect()}
    assert got.keys() == expected.keys() and any(len(given) > 1 for given, _ in got)
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


@pytest.mark.parametrize("clients", [0, 3])
def test_too_few_baskets_give_no_rules(spark, clients):
    sales = spark.createDataFrame([(f"c{i}", p) for i in range(clients) for p in "ab"], "client_id string, product_id string")
    assert baskets.purchase_rules(*baskets.frequent_sets(sales)).count() == 0


def test_forecast_follows_level_and_season(spark):
    rows = []
    for year in (2020, 2021, 2022):
        rows += [("steady", day(year, m, 1), 50) for m in range(1, 13)]
        rows += [("summer", day(year, m, 1), 400 if m == 7 else 100) for m in range(1, 13)]
    rows += [("new", day(2022, 12, 1), 30)]
    later = [("steady", day(2023, 1, 1), 9999), ("future", day(2023, 5, 1), 5)]
    schema = "product string, month_start date, n bigint"
    forecasts = demand.forecast_year(spark.createDataFrame(rows + later, schema), 2023)
    got = {(r.product, r.month_start.month): r.forecast for r in forecasts.collect()}
    assert len(got) == 36 and {r[0] for r in got} == {"steady", "summer", "new"}
    assert got["summer", 7] > 3 * got["summer", 3] and 45 < got["steady", 2] < 55 and 20 < got["new", 12] < 40
    assert _rows(forecasts) == _rows(demand.forecast_year(spark.createDataFrame(rows, schema), 2023))
    error, baseline = demand.forecast_errors(spark.createDataFrame([("a", day(2023, 1, 1), 2.5)], "product string, month_start date, forecast double"),
                                             spark.createDataFrame([("a", day(2022, 1, 1), 7), ("a", day(2023, 1, 1), 3)], schema))
    assert (error, baseline) == (0.5, 4.0)


def test_forecast_beats_the_year_before(spark, sf001):
    known = demand.monthly_demand(plans.sales(spark, sf001)).cache()
    error, baseline = demand.forecast_errors(demand.forecast_year(known, 2024), known)
    assert error <= 0.85 * baseline


def test_warehouse_does_not_depend_on_how_it_was_loaded(spark, tmp_path):
    lines = [("a", 1, "01_02_2021_10_00 s1 5 pen art"), ("a", 2, "01_02_2021_10_00 s1 7 pen toys"), ("a", 3, "broken"),
             ("b", 1, "31_01_2021_10_00 s2 9 pen toys "), ("b", 2, "01_01_2021_00_00 s2 1 cup art"), ("b", 3, "01_01_2021_00_00 s2 1 cup art")]
    frame = lambda rows: spark.createDataFrame(rows, LINES)
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    till_warehouse.load_lines(frame(lines), whole)
    for rows in (lines[4:] * 2, lines[1:5], [], lines, lines):
        till_warehouse.load_lines(frame(rows), parts)
    (tmp_path / "parts" / "version=000099" / "products").mkdir(parents=True)  # a load that failed half-way
    assert _rows(till_warehouse.read_dimension(spark, whole, "products")) == [("cup", "art", 1, 2, 0), ("pen", "toys", 7, 3, 1)]
    assert _rows(till_warehouse.read_dimension(spark, whole, "categories")) == [("art", 2, 3), ("toys", 1, 2)]
    for name in ("products", "categories", "stores"):
        assert _rows(till_warehouse.read_dimension(spark, parts, name)) == _rows(till_warehouse.read_dimension(spark, whole, name))
    for outcome, n in (("valid", 5), ("quarantine", 1)):
        assert _rows(till_warehouse.read_lines_loaded(spark, parts, outcome)) == _rows(till_warehouse.read_lines_loaded(spark, whole, outcome))
        assert till_warehouse.read_lines_loaded(spark, parts, outcome).count() == n
    with pytest.raises(FileNotFoundError):
        till_warehouse.read_dimension(spark, str(tmp_path / "none"), "products")
