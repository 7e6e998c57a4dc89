"""The order sync goes on where another process stopped."""

import os
import subprocess
import sys

from helpers import assert_same_rows
from loadstar.plans import merges
from loadstar.runtime import new_run_dir
from loadstar.sources.tables import read_table
from loadstar.streaming import jobs

RUN_ONCE = """
import sys
from pyspark.sql import SparkSession
from loadstar.sources.tables import read_table
from loadstar.streaming import jobs
run, data_dir = sys.argv[1:]
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC").getOrCreate()
jobs.sync_orders(spark, f"{run}/source", read_table(spark, data_dir, "clean_orders"), f"{run}/table", jobs.StreamPaths(f"{run}/checkpoint", f"{run}/output"))
"""


def test_another_process_resumes_without_losing_changes(spark, sf):
    run = new_run_dir(spark, "order_sync")
    changes = read_table(spark, sf, "order_changes")
    for part in ("batch_id % 2 = 0", "batch_id % 2 = 1"):
        changes.where(part).write.mode("append").parquet(f"{run}/source")
        subprocess.run([sys.executable, "-c", RUN_ONCE, run, sf], check=True, timeout=300, env=os.environ)
    got = jobs.order_table(spark, f"{run}/table").read().drop(*jobs.ORDER_POSITION)
    assert_same_rows(got.collect(), merges.next_orders_state(read_table(spark, sf, "clean_orders"), changes).collect())


def test_small_changes_write_no_more_than_their_size(spark):
    table = jobs.order_table(spark, f"{new_run_dir(spark, 'order_sync')}/table")
    orders = "order_id bigint, customer string, region string, amount double, is_cancelled int, status string, loaded_at timestamp_ntz"
    table.publish(jobs.orders_with_positions(spark.createDataFrame([(k % 90, "A", "EU", 1.0, 0, None, None) for k in range(100)], orders)))
    held = {k: (None, None, "A") for k in range(90)}
    steps = [[(5, 1, 1), (200, 1, 2)], [(5, 3, 1), (5, 3, 2)], [(5, 2, 1), (6, 2, 2)], [(5, 3, 2)], [(k, 4, k) for k in range(40)], []]
    for step in steps:
        rows = [(k, f"B{batch}.{seq}", "EU", 2.0, 0, None, None, batch, seq) for k, batch, seq in step]
        table.change(spark.createDataFrame(rows, orders + ", applied_batch_id bigint, applied_seq bigint"))
        for k, batch, seq in step:
            if k not in held or held[k][0] is None or (batch, seq) > held[k][:2]:
                held[k] = (batch, seq, f"B{batch}.{seq}")
        got = table.read().select("order_id", "applied_batch_id", "applied_seq", "customer").collect()
        assert len(got) == 100 + (200 in held)
        assert {r[0]: tuple(r[1:]) for r in got} == held
    log = sorted(tuple(r) for r in table._log().collect())
    # The change to 40 orders was worked into a new version; those before it weren't.
    assert [(is_change, n) for _, _, is_change, n in log] == [(False, 100), (True, 2), (True, 1), (True, 2), (True, 1), (True, 40), (False, 101), (True, 0)]
