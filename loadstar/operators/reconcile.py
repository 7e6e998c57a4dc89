"""Reconciliation: the same totals computed on two sides of a copy, compared.

Each side is aggregated on its own (partial aggregation, one row per group
and map task in the shuffle), then the two small results are joined on the
group keys with null-safe equality, so a null group matches a null group and
a group present on one side only still gets a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reconcile(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    source_measures: dict[str, Column],
    target_measures: dict[str, Column],
) -> DataFrame:
    """Per group: each measure on both sides (0 where a side has no rows),
    their differences (target minus source) and ``matched`` when all are 0.

    ``source_measures`` and ``target_measures`` map a measure name to an
    aggregate expression; both must name the same measures.
    """
    if set(source_measures) != set(target_measures):
        raise ValueError("both sides must compute the same measures")
    names = list(source_measures)
    s = source.groupBy(*keys).agg(*[source_measures[n].alias(f"source_{n}") for n in names])
    t = target.groupBy(*keys).agg(*[target_measures[n].alias(f"target_{n}") for n in names])
    cond = None
    for k in keys:
        c = s[k].eqNullSafe(t[k])
        cond = c if cond is None else cond & c
    j = s.join(t, cond, "full_outer")
    out = [F.coalesce(s[k], t[k]).alias(k) for k in keys]
    matched = F.lit(True)
    for n in names:
        sv = F.coalesce(s[f"source_{n}"], F.lit(0))
        tv = F.coalesce(t[f"target_{n}"], F.lit(0))
        out += [sv.alias(f"source_{n}"), tv.alias(f"target_{n}"), (tv - sv).alias(f"diff_{n}")]
        matched = matched & (tv == sv)
    return j.select(*out, matched.alias("matched"))
