"""Physical plans: filters and columns reach the scan, hot paths stay in the
JVM, and small dimension tables are broadcast."""

from loadstar.plans import activity, changes, logs, merges, orders
from loadstar.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark, sf):
    plan = _plan(activity.filter_project(spark, sf))
    assert "EqualTo(kind,purchase)" in plan and "GreaterThan(value,50.0)" in plan and "PushedFilters" in plan
    assert "ReadSchema: struct<id:bigint,kind:string,value:double>" in plan


def test_region_query_prunes_columns(spark, sf):
    plan = _plan(orders.quickstart_region_report(spark, sf))
    assert "ReadSchema: struct<region:string,amount:double>" in plan


def test_merge_and_reports_have_no_python(spark, sf):
    dfs = [
        merges.next_orders_state(read_table(spark, sf, "clean_orders"), read_table(spark, sf, "order_changes")),
        changes.change_latest_per_order(spark, sf),
        logs.audit_sql(spark, sf),
        logs.classify_errors(spark, sf),
    ]
    for df in dfs:
        plan = _plan(df)
        assert "Python" not in plan and "MapInArrow" not in plan and "ArrowEval" not in plan


def test_connections_are_broadcast(spark, sf):
    assert "BroadcastHashJoin" in _plan(logs.statement_kind_summary(spark, sf))


def test_top_k_is_distributed(spark, sf):
    assert "TakeOrderedAndProject" in _plan(orders.first_row(spark, sf))


def test_hot_key_is_pre_aggregated_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from loadstar.operators import merge

    # One key holds a third of the changes.
    changes = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"),
        (F.col("id") % 97).cast("string").alias("v"),
        F.col("id").alias("seq"),
    )
    target = spark.createDataFrame([(7, "old")], "k bigint, v string")
    nxt = merge.upsert(target, changes, ["k"], ["seq"], keys_never_null=True)
    plan = _plan(nxt)
    assert "partial_max_by" in plan
    assert plan.index("partial_max_by") > plan.index("Exchange hashpartitioning(k")
    assert nxt.filter("k = 7").collect()[0]["v"] == str(29_997 % 97)
