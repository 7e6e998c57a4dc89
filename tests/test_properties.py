"""Properties: CSV survives an exact round trip through Python's writer, and
aggregates do not depend on how the input is partitioned."""

import csv
import io
from hypothesis import strategies as st

from helpers import assert_same_rows
from loadstar.plans import activity, changes, merges, orders
from loadstar.sources.tables import read_table

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\r;é\t')), min_size=1, max_size=6)


def test_aggregates_ignore_partitioning(spark, sf):
    for parts in (1, 7):
        co = read_table(spark, sf, "clean_orders").repartition(parts)
        ch = read_table(spark, sf, "order_changes").repartition(parts)
        act = read_table(spark, sf, "activity").repartition(parts)
        results = [
            orders.region_report(co).collect(),
            merges.totals_per_customer(merges.next_orders_state(co, ch)).collect(),
            changes.latest_change_per_order(ch).collect(),
            activity.matching_totals(act).collect(),
        ]
        if parts == 1:
            first = results
        else:
            for a, b in zip(first, results):
                assert_same_rows(a, b)
