"""Hot keys are split across salts, and salted joins return exactly what plain joins return."""

from pyspark.sql import functions as F

from factorlake.operators import skew
from helpers import spark_bag


def frames(spark):
    # made-up remittance lines: one hot key and a few cold ones
    lines = [(f"M{i}", "POL9", "Quill", 300 + i % 7) for i in range(500)]
    lines += [(f"C{i}", f"POL{i}", "Birch", 100) for i in range(5)]
    large = spark.createDataFrame(lines, "txn_id string, policy_number string, insurer string, amount int")
    small = spark.createDataFrame(
        [("POL9", "Quill", 303), ("POL9", "Quill", 50000), ("POL1", "Birch", 100), ("POL7", "Birch", 1)],
        "policy_number string, insurer string, expected int",
    )
    return large, small


def test_hot_key_is_detected_and_spread(spark):
    large, _ = frames(spark)
    hot = skew.hot_keys(large, ["policy_number", "insurer"], 100).collect()
    assert [(r.policy_number, r.insurer, r[skew.SPLITS]) for r in hot] == [("POL9", "Quill", 5)]
    salted = skew.salt_large_side(large, spark.createDataFrame(hot), ["policy_number", "insurer"])
    salts = {r[skew.SALT] for r in salted.where(F.col("policy_number") == "POL9").collect()}
    assert salts == {0, 1, 2, 3, 4}
    assert {r[skew.SALT] for r in salted.where(F.col("policy_number") != "POL9").collect()} == {0}


def test_salted_join_equals_plain_join(spark):
    large, small = frames(spark)
    keys = ["policy_number", "insurer"]
    band = F.col("s.expected") == F.col("l.amount")
    salted = skew.salted_join(large, small, keys, condition=band, rows_per_split=100).select(
        "txn_id", "policy_number", "insurer", "amount", "expected")
    plain = large.alias("l").join(small.alias("s"), keys).where(F.col("expected") == F.col("amount")).select(
        "txn_id", "policy_number", "insurer", "amount", "expected")
    assert spark_bag(salted).equals(spark_bag(plain))
    anti = skew.salted_join(large, small, keys, condition=band, how="left_anti", rows_per_split=100)
    plain_anti = large.alias("l").join(small.alias("s"), [F.col("l.policy_number") == F.col("s.policy_number"),
                                                         F.col("l.insurer") == F.col("s.insurer"), band], "left_anti")
    assert spark_bag(anti.select(*large.columns)).equals(spark_bag(plain_anti))


def test_each_side_is_shuffled_once(spark, tmp_path):
    """On tables too large to broadcast, finding hot keys must not cost a shuffle of the tables themselves."""
    large = spark.range(200_000).selectExpr("id AS txn_id", "id % 5000 AS policy_number", "id % 7 AS insurer")
    small = spark.range(100_000).selectExpr("id % 5000 AS policy_number", "id % 7 AS insurer", "id AS expected")
    for name, df in (("large", large), ("small", small)):
        df.write.parquet(str(tmp_path / name))
    large, small = (spark.read.parquet(str(tmp_path / name)) for name in ("large", "small"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        joined = skew.salted_join(large, small, ["policy_number", "insurer"], rows_per_split=1000)
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("SortMergeJoin") == 1 and plan.count("Exchange hashpartitioning") == 2
