"""Known answers on tables built from row-number formulas with spark.range."""

from pyspark.sql import functions as F

from loadstar.plans import activity, orders, staging

def _orders_quick(spark):
    regions = F.element_at(F.array(F.lit("EMEA"), F.lit("AMER"), F.lit("APAC")), (F.col("id") % 3 + 1).cast("int"))
    return spark.range(1, 50_001).select(
        F.col("id").alias("order_id"),
        F.format_string("customer-%03d", F.col("id") % 500).alias("customer"),
        regions.alias("region"),
        (((F.col("id") * 37) % 9973) / 100).alias("amount"),
    )


def test_region_totals_above_ten(spark):
    got = [tuple(r) for r in orders.region_report(_orders_quick(spark)).collect()]
    assert got == [("AMER", 14989, 821496.88), ("APAC", 14989, 821480.41), ("EMEA", 14990, 821523.35)]


def test_region_counts(spark):
    got = {r["region"]: r["count"] for r in _orders_quick(spark).groupBy("region").count().collect()}
    assert got == {"AMER": 16667, "APAC": 16667, "EMEA": 16666}


def test_first_emea_orders_by_id(spark):
    df = _orders_quick(spark).filter(F.col("region") == "EMEA").orderBy("order_id").limit(3)
    assert [(r["order_id"], r["amount"]) for r in df.collect()] == [(3, 1.11), (6, 2.22), (9, 3.33)]


def test_event_value_total(spark):
    events = spark.range(1, 100_001).select(
        F.col("id"),
        F.element_at(F.array(*[F.lit(k) for k in ("click", "view", "purchase", "refund")]), (F.col("id") % 4 + 1).cast("int")).alias("kind"),
        (((F.col("id") * 13) % 10007) / 100).alias("value"),
    )
    total = sum(r["total"] for r in activity.totals_per_kind(events).collect())
    assert round(total, 2) == 4_999_911.22


def test_chunks_of_three(spark):
    rows = spark.range(7).select(F.lit("L").alias("load_id"), F.col("id").alias("row_index"))
    sizes = [r["count"] for r in staging.chunk_ids(rows, 3).groupBy("chunk_id").count().orderBy("chunk_id").collect()]
    assert sizes == [3, 3, 1]
    assert staging.chunk_ids(rows.limit(0), 3).count() == 0
