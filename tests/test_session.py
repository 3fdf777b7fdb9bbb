import pytest
from pyspark.sql import functions as F

from cairn.session import small_batches, spread


def test_spread_reaches_every_core_and_leaves_split_inputs_alone(spark):
    target = spark.sparkContext.defaultParallelism
    single = spark.range(200).select(F.col("id"), (F.col("id") % 7).cast("string").alias("line")).coalesce(1)
    spread_out = spread(single)
    assert spread_out.rdd.getNumPartitions() == target
    assert sorted(r.id for r in spread_out.collect()) == list(range(200))
    many = spark.range(0, 200, 1, target + 2)
    assert spread(many) is many


def test_spread_keeps_copies_of_a_row_together(spark):
    rows = [("f", 1, "a b c")] * 5 + [("f", 2, "x")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").coalesce(1)
    placed = spread(df).select("line_no", F.spark_partition_id().alias("p")).collect()
    assert len({r.p for r in placed if r.line_no == 1}) == 1


def test_small_batches_hold_for_reading_and_end_with_their_context(spark, tmp_path):
    path = str(tmp_path / "texts")
    spark.range(0, 5000, 1, 1).selectExpr("id", "repeat('text ', 100) as text").write.parquet(path)

    def batches_read():
        plan = spark.read.parquet(path)._jdf.queryExecution().executedPlan()
        assert plan.execute().count() == 5000
        return plan.child().metrics().apply("numInputBatches").value()

    usual = batches_read()
    with pytest.raises(ValueError), small_batches(spark):
        assert batches_read() >= 5000 / 512 > usual
        raise ValueError
    assert batches_read() == usual
