"""Lake tables: versions publish atomically, keep their definition, and a
bucketed table is joined on its key without shuffling it."""

import tempfile

from helpers import assert_same_rows
from loadstar.plans import merges
from loadstar.sinks.lake_table import LakeTable
from loadstar.sources.tables import read_table


def test_publish_keeps_definition_and_casts_by_name(spark):
    t = LakeTable.create(spark, "lt_def", tempfile.mkdtemp(), spark.createDataFrame([], "a bigint, b string").schema)
    t.publish(spark.createDataFrame([("x", 1)], "b string, a int"))
    assert [tuple(r) for r in t.read().collect()] == [(1, "x")]
    assert t.read().schema.simpleString() == "struct<a:bigint,b:string>"
    t.drop()


def test_bucketed_merge_shuffles_only_the_changes(spark, sf):
    target = read_table(spark, sf, "clean_orders")
    changes = read_table(spark, sf, "order_changes")
    t = LakeTable.create(spark, "lt_bucketed", tempfile.mkdtemp(), target.schema, bucket_by=("order_id", 8))
    t.publish(target)
    nxt = merges.next_orders_state(t.read(), changes)
    plan = nxt._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert_same_rows(nxt.collect(), merges.next_orders_state(target, changes).collect())
    t.publish(nxt)
    assert t.read().count() == nxt.count()
    t.drop()


def test_not_null_check_blocks_the_publish(spark):
    import pytest

    from loadstar.sinks.lake_table import ConstraintViolation

    t = LakeTable.create(spark, "lt_nn", tempfile.mkdtemp(), spark.createDataFrame([], "a bigint, b string").schema)
    t.publish(spark.createDataFrame([(1, "x")], "a bigint, b string"))
    with pytest.raises(ConstraintViolation):
        t.apply([lambda df: df.withColumn("b", df["b"].substr(5, 1)).selectExpr("a", "nullif(b, '') AS b")], not_null=["b"])
    assert [tuple(r) for r in t.read().collect()] == [(1, "x")]
    t.apply([lambda df: df.withColumn("b", df["b"].substr(1, 1))], not_null=["a", "b"])
    assert [tuple(r) for r in t.read().collect()] == [(1, "x")]
    t.drop()


def test_adopted_data_is_never_appended_to(spark, sf):
    import pytest

    from loadstar.sources.tables import table_path

    t = LakeTable.adopt(spark, "lt_adopted", tempfile.mkdtemp(), table_path(sf, "clean_orders"))
    before = t.read().count()
    with pytest.raises(ValueError):
        t.append(t.read().limit(1))
    t.publish(t.read())
    t.append(t.read().limit(1))
    assert t.read().count() == before + 1
    t.drop()
