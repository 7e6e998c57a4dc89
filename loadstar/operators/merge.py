"""Keyed merges as pure functions from DataFrames to a table's next state.

A database applies an upsert one row at a time, in order, so its result is a
sequential fold over the change rows. The same result comes from two
partitioned steps:

1. collapse the changes per key with ``max_by`` / ``min_by`` over the order
   columns (partial aggregation runs map-side, so a hot key costs one row per
   map task, not one per change), and
2. join the collapsed changes to the target on the key and pick each column
   by which side is present.

Nothing here triggers a job; the caller decides when to write.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_T = "__in_target"
_C = "__in_changes"
_LAST = "__last"
_FIRST = "__first"


def _order_struct(order_by: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_by])


def _check_keys(keys: Sequence[str], columns: Sequence[str]) -> None:
    if not keys:
        raise ValueError("an upsert needs at least one key column")
    missing = [k for k in keys if k not in columns]
    if missing:
        raise ValueError(f"key columns {missing} are not among the written columns {list(columns)}")


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, else null."""
    expr = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def not_null_rules(key: str, required: Sequence[str]) -> list[tuple[str, Column]]:
    """Rules for a change that a target with NOT NULL columns would refuse.

    The key comes first ('null_key'), then each required column in order
    ('null_<column>').
    """
    rules = [("null_key", F.col(key).isNull())]
    rules += [(f"null_{c}", F.col(c).isNull()) for c in required]
    return rules


@dataclass
class Split:
    """Changes divided into those a target accepts and those it refuses."""

    valid: DataFrame
    invalid: DataFrame


def split_valid(changes: DataFrame, rules: Sequence[tuple[str, Column]]) -> Split:
    """Tag each change with its first broken rule and split on it."""
    tagged = changes.withColumn("reason", first_failed_rule(rules))
    return Split(
        valid=tagged.filter(F.col("reason").isNull()).drop("reason"),
        invalid=tagged.filter(F.col("reason").isNotNull()),
    )


def collapse_changes(
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    last_columns: Sequence[str],
    first_columns: Sequence[str] = (),
) -> DataFrame:
    """One row per key: ``last_columns`` from its last change, ``first_columns``
    from its first, in the order given by ``order_by``.

    Rows are compared on the ``order_by`` struct, so ties (identical
    redelivered copies) are harmless.
    """
    order = _order_struct(order_by)
    aggs = [F.max_by(F.struct(*[F.col(c) for c in last_columns]), order).alias(_LAST)]
    if first_columns:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in first_columns]), order).alias(_FIRST))
    return changes.groupBy(*keys).agg(*aggs)


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
    update_columns: Sequence[str] | None = None,
    defaults: dict[str, Column] | None = None,
    action_column: str | None = None,
    keys_never_null: bool = False,
) -> DataFrame:
    """The target after applying ``changes`` one by one in ``order_by`` order.

    - ``columns``: the written columns (keys included); default all target
      columns present in ``changes``.
    - ``update_columns``: the columns a matched key overwrites, NULL included;
      default every written non-key column. An empty list makes this an
      insert-if-absent.
    - A matched key's rows (all of them, if the target repeats the key) take
      the update columns of the key's last change; other columns stay.
    - A new key is inserted once: update columns from its last change, the
      other written columns from its first change, the rest from ``defaults``
      or null.
    - A change whose key holds a NULL never matches, so it is inserted as is.
    - ``action_column``, when given, names an added column holding 'insert',
      'update' or 'keep' for each output row.
    - ``keys_never_null``: the caller has already removed changes with a NULL
      key part, so the second pass over the changes that inserts them is
      skipped.
    """
    target_cols = target.columns
    if columns is None:
        columns = [c for c in target_cols if c in changes.columns]
    _check_keys(keys, columns)
    non_keys = [c for c in columns if c not in keys]
    if update_columns is None:
        update_columns = non_keys
    unknown = [c for c in update_columns if c not in non_keys]
    if unknown:
        raise ValueError(f"update columns {unknown} are keys or not written")
    first_only = [c for c in non_keys if c not in update_columns]
    defaults = defaults or {}

    null_key = None
    for k in keys:
        cond = F.col(k).isNull()
        null_key = cond if null_key is None else (null_key | cond)
    keyed = changes if keys_never_null else changes.filter(~null_key)
    loose = changes.filter(null_key)

    # max_by / min_by need a non-empty struct; a key column stands in.
    collapsed = collapse_changes(
        keyed, keys, order_by, list(update_columns) or [keys[0]], first_only or [keys[0]]
    ).withColumn(_C, F.lit(True))

    joined = target.withColumn(_T, F.lit(True)).join(collapsed, on=list(keys), how="full_outer")
    in_t = F.col(_T).isNotNull()
    in_c = F.col(_C).isNotNull()

    def default_of(c: str) -> Column:
        return defaults.get(c, F.lit(None)).cast(target.schema[c].dataType)

    out = []
    for c in target_cols:
        if c in keys:
            out.append(F.col(c))
        elif c in update_columns:
            out.append(F.when(in_c, F.col(f"{_LAST}.{c}")).otherwise(F.col(c)).alias(c))
        elif c in first_only:
            out.append(F.when(in_t, F.col(c)).otherwise(F.col(f"{_FIRST}.{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(c)).otherwise(default_of(c)).alias(c))
    loose_cols = [
        (F.col(c).cast(target.schema[c].dataType) if c in columns else default_of(c)).alias(c)
        for c in target_cols
    ]
    if action_column:
        action = F.when(~in_t, F.lit("insert"))
        if update_columns:
            action = action.when(in_c, F.lit("update"))
        out.append(action.otherwise(F.lit("keep")).alias(action_column))
        loose_cols.append(F.lit("insert").alias(action_column))
    merged = joined.select(*out)
    if keys_never_null:
        return merged
    return merged.unionByName(loose.select(*loose_cols))


def insert_if_absent(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
    keys_never_null: bool = False,
) -> DataFrame:
    """Target rows unchanged, plus one row per new key from its first change.

    A change whose key holds a NULL matches nothing, so each such change is
    added as a row of its own (``keys_never_null`` skips that pass when the
    caller has removed such changes already).
    """
    if columns is None:
        columns = [c for c in target.columns if c in changes.columns]
    _check_keys(keys, columns)
    non_keys = [c for c in columns if c not in keys]
    order = _order_struct(order_by)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    firsts = changes.filter(~null_key).groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in non_keys] or [F.col(keys[0])]), order).alias(_FIRST)
    )
    new_keys = firsts.join(target.select(*keys), on=list(keys), how="left_anti")
    added = new_keys.select(
        *[
            (F.col(c) if c in keys else F.col(f"{_FIRST}.{c}") if c in non_keys else F.lit(None))
            .cast(target.schema[c].dataType)
            .alias(c)
            for c in target.columns
        ]
    )
    loose = changes.filter(null_key).select(
        *[(F.col(c) if c in columns else F.lit(None)).cast(target.schema[c].dataType).alias(c) for c in target.columns]
    )
    out = target.unionByName(added)
    return out if keys_never_null else out.unionByName(loose)


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Assign expressions to the rows where ``predicate`` is true.

    All assignments read the old values, as in one SQL ``UPDATE``. A NULL
    predicate leaves the row alone. The result carries a boolean
    ``__affected`` column for counting; drop it before writing.
    """
    hit = F.coalesce(predicate, F.lit(False))
    cols = []
    for c in df.columns:
        if c in assignments:
            cols.append(F.when(hit, assignments[c].cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols, hit.alias("__affected"))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false or NULL."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def delete_matching_keys(df: DataFrame, params: DataFrame, key: str, param: str | None = None) -> DataFrame:
    """Run ``DELETE ... WHERE key = ?`` once per parameter row.

    Parameters are de-duplicated first (partial aggregation), then removed
    with an anti join; a NULL parameter matches nothing.
    """
    param = param or key
    keys = params.select(F.col(param).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return df.join(keys, on=key, how="left_anti")


def rows_matching_keys(df: DataFrame, params: DataFrame, key: str, param: str | None = None) -> DataFrame:
    """Rows of ``df`` that some parameter row's key matches."""
    param = param or key
    keys = params.select(F.col(param).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return df.join(keys, on=key, how="left_semi")
