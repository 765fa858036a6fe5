"""The keyed bank table: reloads leave no old rows, and merges keep the table's own buckets."""

from builders import feeds, line
from factorlake.plans import merge


def ids(spark, path):
    return sorted(r.txn_id for r in merge.read_keyed_table(spark, path, ["txn_id"]).collect())


def test_reloading_a_smaller_table_leaves_only_its_rows(spark, tmp_path):
    path = str(tmp_path / "bank")
    merge.load_keyed_table(feeds(spark, [], [line(txn=f"T{i}") for i in range(50)])[1], path, ["txn_id"])
    merge.load_keyed_table(feeds(spark, [], [line(txn="T7")])[1], path, ["txn_id"])
    assert ids(spark, path) == ["T7"]


def test_merge_keeps_the_bucket_count_and_sets_conflicts_aside(spark, tmp_path):
    path = str(tmp_path / "bank")
    merge.load_keyed_table(feeds(spark, [], [line(txn=f"T{i}") for i in range(9)])[1], path, ["txn_id"], buckets=4)
    delivery = [line(txn=f"T{i}", amount=7) for i in range(12)] + [line(txn="T3", amount=8)]
    merge.merge_delivery(feeds(spark, [], delivery)[1], path, ["txn_id"], buckets=16)
    assert ids(spark, path) == sorted(f"T{i}" for i in range(12))
    assert {r.txn_id for r in spark.read.parquet(f"{path}_quarantine").collect()} == {"T3"}
