import pytest

from cairn.operators import warehouse as ops
from cairn.plans import warehouse as plans
from tests.oracle import assert_same_rows


def test_orphans_and_shared_names(spark):
    categories = spark.createDataFrame([("c1", "tools"), ("c2", "tools"), ("c3", "toys")], "category_id string, category_name string")
    products = spark.createDataFrame([("p1", "a", 1, "c1"), ("p2", "b", 2, "c2"), ("p3", "c", 3, "c9")],
                                     "product_id string, product_name string, price bigint, category_id string")
    sales = spark.createDataFrame([("s1", "p1"), ("s2", "p2"), ("s3", "p3"), ("s4", "p9"), ("s5", None)],
                                  "sale_id string, product_id string")
    expected = {("tools", 2), (None, 2)}
    assert set(map(tuple, ops.sales_per_category(sales, products, categories).collect())) == expected
    denorm_products = ops.denormalize_products(products, categories)
    assert set(map(tuple, ops.sales_per_category_via_products(sales, denorm_products).collect())) == expected
    denorm_sales = ops.denormalize_sales(sales, products)
    assert set(map(tuple, ops.sales_per_category_via_sales(denorm_sales, categories).collect())) == expected


def test_create_only_if_absent(spark, sf001, tmp_path):
    path = str(tmp_path / "products2")
    first = plans.stored_denormalized_products(spark, sf001, path).count()
    again = plans.stored_denormalized_products(spark, sf001 + "/../sf0.001", path).count()
    assert first == again


@pytest.mark.parametrize("query,sql", [
    (plans.scan_columns, plans.SCAN_COLUMNS_SQL),
    (plans.denormalize_products, plans.DENORMALIZED_PRODUCTS_SQL),
    (plans.denormalize_sales, plans.DENORMALIZED_SALES_SQL),
    (plans.sales_per_category, plans.SALES_PER_CATEGORY_SQL),
    (plans.sales_per_category_via_products, plans.SALES_PER_CATEGORY_SQL),
    (plans.sales_per_category_via_sales, plans.SALES_PER_CATEGORY_SQL),
    (plans.sales_per_category_all_ways, plans.SALES_PER_CATEGORY_ALL_WAYS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def test_salted_lookup_equals_broadcast_lookup(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/sale_facts.parquet")
    products = spark.read.parquet(f"{sf001}/products.parquet")
    small = ops.denormalize_sales(sales, products)
    salted = ops.denormalize_sales(sales, products, max_broadcast_rows=0)
    assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, salted.collect()), key=str)
    assert salted.count() == sales.count()


def test_scan_skips_rows_that_hold_nothing_wanted(spark):
    table = spark.createDataFrame([("1", "a", None, 1), ("2", None, None, 2), ("3", None, "", 3)], "k string, a string, b string, c int")
    assert sorted(map(tuple, ops.scan_columns(table, "k", ["a", "b"]).collect())) == [("1", "a", None), ("3", None, "")]
