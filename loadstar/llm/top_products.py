"""Exact search for the vectors with the largest inner products.

Candidates are dealt to shards of bounded size and queries to blocks, so a task
holds one shard and one block. In each shard a ball tree bounds what a ball can
score for a query: the product with its centre plus the query's length times
its radius. A query visits the leaves from the highest bound down and stops
when no bound reaches its k-th best score. Each query first searches one shard;
the k-th score found there is shared with all others, which start from it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstar.runtime import new_run_dir, ship_package

SHARD = 8192
BLOCK = 4096
LEAF = 128
_FOUND = "query_id long, vec_id long, score long"


def scaled(vector: Column, scale: int = 256) -> Column:
    """Components as integers, ``floor(scale * x)``; null for a vector that is
    null, empty or holds a null or non-finite component."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors count as ending in zeros."""
    if vectors.map(len).eq(width).all():
        return np.stack(vectors.to_list()).astype(np.float64)
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def ball_tree(points: np.ndarray) -> tuple[list[np.ndarray], list[list[tuple[int, np.ndarray, float]]]]:
    """Leaves as row numbers, and for each leaf the balls around it from the
    root down, each as (number, centre, radius)."""
    leaves, paths, made = [], [], 0
    todo = [(np.arange(len(points)), [])]
    while todo:
        rows, path = todo.pop()
        own = points[rows]
        centre = own.mean(axis=0)
        path = [*path, (made, centre, float(np.sqrt(((own - centre) ** 2).sum(axis=1).max())))]
        made += 1
        if len(rows) <= LEAF:
            leaves.append(rows)
            paths.append(path)
            continue
        order = np.argsort(own[:, np.argmax(own.var(axis=0))], kind="stable")
        half = len(rows) // 2
        todo += [(rows[order[:half]], path), (rows[order[half:]], path)]
    return leaves, paths


def search_shard(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query its ``k`` best ids and scores among ``points`` that reach
    ``floor``; unused places have score -inf. Ties go to smaller ids."""
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    leaves, paths = ball_tree(points)
    lengths = np.sqrt((queries**2).sum(axis=1))
    reach = floor.astype(np.float64).copy()
    slack = 1e-9 * (1 + lengths * np.sqrt((points**2).sum(axis=1).max()))
    known: dict[int, np.ndarray] = {}
    bounds = np.empty((len(queries), len(leaves)))
    for at, path in enumerate(paths):
        bound = np.full(len(queries), np.inf)
        for number, centre, radius in path:  # a leaf is cut with any ball around it
            if number not in known:
                known[number] = queries @ centre + lengths * radius + slack
            bound = np.minimum(bound, known[number])
            if (bound < reach).all():
                break
        bounds[:, at] = bound
    order = np.argsort(-bounds, axis=1, kind="stable")
    for step in range(len(leaves)):
        leaf = order[:, step]
        live = np.flatnonzero(bounds[np.arange(len(queries)), leaf] >= reach)
        if not len(live):
            break
        for one in np.unique(leaf[live]):
            who, rows = live[leaf[live] == one], leaves[one]
            scores = queries[who] @ points[rows].T
            scores[query_ids[who][:, None] == ids[rows][None, :]] = -np.inf
            some = scores.max(axis=1) >= reach[who]
            who, scores = who[some], scores[some]
            if not len(who):
                continue
            all_scores = np.hstack([best[who], scores])
            all_ids = np.hstack([best_ids[who], np.broadcast_to(ids[rows], scores.shape)])
            top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            best[who] = np.take_along_axis(all_scores, top, axis=1)
            best_ids[who] = np.take_along_axis(all_ids, top, axis=1)
            reach[who] = np.maximum(reach[who], best[who, -1])
    return best_ids, best


def _searcher(k: int):
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(candidates):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(queries["vector"].map(len).max(), candidates["vector"].map(len).max())
        ids, query_ids = candidates["id"].to_numpy(), queries["id"].to_numpy()
        found, scores = search_shard(ids, _matrix(candidates["vector"], width), query_ids, _matrix(queries["vector"], width), queries["floor"].to_numpy(), k)
        rows, places = np.nonzero(scores > -np.inf)
        return pd.DataFrame({"query_id": query_ids[rows], "vec_id": found[rows, places], "score": scores[rows, places].astype(np.int64)})

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``vectors`` that
    ``is_query`` marks, the ``k`` others with the largest inner product of
    ``scaled`` components, all if there are fewer; ties go to smaller ids.

    Rows whose id or vector is null, or whose vector has null or non-finite
    components, take no part. A row is never compared with rows of its own id.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "top_products")
    whole = vectors.select(F.col(id_column).cast("long").alias("id"), scaled(F.col(vector)).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    whole.where("id is not null and vector is not null").write.parquet(f"{folder}/vectors")
    whole = spark.read.parquet(f"{folder}/vectors")
    total, asked = whole.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-total // SHARD) or 1, -(-asked // BLOCK) or 1

    own_shard = F.pmod(F.xxhash64("id"), F.lit(shards))
    candidates = whole.select("id", "vector", own_shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = spark.read.parquet(f"{folder}/vectors").where("asks").select("id", "vector", own_shard.alias("home"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))

    def search(asking: DataFrame) -> DataFrame:
        return asking.groupBy("shard", "block").cogroup(candidates.groupBy("shard", "block")).applyInPandas(_searcher(k), _FOUND)

    search(queries.withColumn("floor", F.lit(float("-inf"))).withColumnRenamed("home", "shard")).write.parquet(f"{folder}/found/step=1")
    first = spark.read.parquet(f"{folder}/found/step=1")
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("reached"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != F.col("home"))
    asking = (
        queries.join(floors, queries["id"] == floors["query_id"], "left")
        .select("id", "vector", "block", F.coalesce(F.col("reached").cast("double"), F.lit(float("-inf"))).alias("floor"), F.explode(others).alias("shard"))
    )
    return _best(first.unionByName(search(asking)), k).select("query_id", "rank", "vec_id", "score")
