import pytest

from cairn.operators import catalogue as ops
from cairn.plans import catalogue as plans
from tests.oracle import assert_same_rows


@pytest.fixture
def catalogue(spark):
    rows = [("a", 4.5), ("b", 64.25), ("c", 5.0), ("d", 100.0), ("e", 100.5)]
    return spark.createDataFrame(rows, "name string, price double")


def test_range_discount_lookup(spark, catalogue):
    assert ops.in_price_range(catalogue, 5, 100).count() == 3
    halved = dict(ops.discount(catalogue, 50).collect())
    assert halved["a"] == 2.25 and halved["b"] == 32.125
    assert dict(ops.discount(catalogue, 150).collect())["d"] == -50.0
    names = spark.createDataFrame([("a",), ("zz",), ("a ",)], "name string")
    assert dict(ops.lookup(catalogue, names).collect()) == {"a": 4.5, "zz": -1.0, "a ": -1.0}


def test_replay_in_any_split_of_the_log(spark, catalogue):
    changes = spark.createDataFrame(
        [(1, "store", "a", 1.0), (2, "remove", "a", None), (3, "store", "g", 7.0), (4, "remove", "zz", None),
         (5, "store", "b", 3.0), (6, "store", "a", 4.0), (7, "remove", "c", None)],
        "seq bigint, action string, name string, price double")
    whole = sorted(map(tuple, ops.replay(catalogue, changes).collect()))
    assert ("a", 4.0) in whole and ("g", 7.0) in whole and not any(n == "c" for n, _ in whole)
    for cut in range(1, 8):
        step = ops.replay(catalogue, changes.where(f"seq <= {cut}"))
        step = ops.replay(step, changes.where(f"seq > {cut}"))
        assert sorted(map(tuple, step.collect())) == whole


@pytest.mark.parametrize("query,sql", [
    (plans.products_in_price_range, plans.PRICE_RANGE_SQL),
    (plans.discount_prices, plans.DISCOUNT_50_SQL),
    (plans.lookup_prices, plans.LOOKUP_PRICES_SQL),
    (plans.upsert_prices, plans.UPSERT_PRICES_SQL),
    (plans.remove_products, plans.REMOVE_PRODUCTS_SQL),
    (plans.catalogue_replay, plans.CATALOGUE_REPLAY_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def test_stores_and_removals(spark, catalogue):
    changes = spark.createDataFrame([(1, "store", "a", 9.0), (3, "store", "a", 7.0), (2, "store", "a ", 1.0), (4, "remove", "b", None)],
                                    "seq bigint, action string, name string, price double")
    assert dict(ops.upsert(catalogue, changes).collect()) == {"a": 7.0, "a ": 1.0, "b": 64.25, "c": 5.0, "d": 100.0, "e": 100.5}
    gone = spark.createDataFrame([("a",), ("a",), ("A",), ("zz",)], "name string")
    assert set(dict(ops.remove(catalogue, gone).collect())) == {"b", "c", "d", "e"}
