"""Tests for the physical plans of joins on large tables."""

from domigrid.operators import skew
from domigrid.operators.layout import join_windows
from tests.support.builders import points
from tests.support.compare import get_physical_plan


def test_salted_join_computes_facts_once_and_does_not_force_sort_merge(spark):
    facts = spark.range(500).selectExpr("id", "id % 5 AS key")
    lookup = spark.sql("VALUES (1L, 'a') AS lookup(key, value)")
    plan = get_physical_plan(skew.salted_join(facts, lookup, ["key"], "left", ["id"]))
    assert "BroadcastHashJoin" in plan and ") Range" not in plan


def test_all_hot_keys_are_salted_when_too_many_to_broadcast(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 2)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    facts = spark.range(2000).selectExpr("id", "id % 5 AS key")
    joined = skew.salted_join(
        facts, spark.range(5).toDF("key"), ["key"], "inner", ["id"], 20
    )
    assert "Broadcast" not in get_physical_plan(joined) and joined.count() == 2000
    assert joined.selectExpr("key", "spark_partition_id()").distinct().count() == 10


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    for length, is_broadcast in ((10, True), (10_000, False)):
        lookup = spark.range(3).selectExpr(
            "id", f"array(struct(repeat('x', {length}))) AS notes"
        )
        joined = skew.lookup_join(
            spark.range(9), lookup, ["id"], "left", ["id"], 10_000
        )
        assert ("Broadcast" in get_physical_plan(joined)) == is_broadcast


def test_window_lookups_do_not_shuffle_stored_points(spark):
    windows = spark.sql("VALUES (0D, 0D, 5D, 5D) AS windows(xmin, ymin, xmax, ymax)")
    plan = get_physical_plan(join_windows(points(spark, [(1, 1), (9, 9)]), windows))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
