"""Exact counts of documents and tokens for every context limit.

Documents are encoded and counted by length. From the histogram, sums from the
longest length down answer, for any limit, how many documents reach it, how
many tokens they hold, and how many tokens are left when every document is cut
there. The histogram has at most one row per length, and its sums are taken
block by block, so no task sees all of it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstar.runtime import ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Lengths that are summed together before blocks are.
BLOCK = 1024


def default_ranks() -> str:
    """The rank file of the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's contents, without special tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def _counter(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in batches:
            lengths = [len(encoding.encode_ordinary(text)) if (text := value.as_py()) else 0 for value in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])

    return run


def length_histogram(documents: DataFrame, text: str = "text", ranks_path: str | None = None) -> DataFrame:
    """``(n_tokens, n_documents)`` for each encoded length that occurs. Null and
    empty texts have length 0."""
    spark = documents.sparkSession
    ship_package(spark)
    with open(ranks_path or default_ranks(), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    return documents.select(text).mapInArrow(_counter(ranks), "n_tokens long").groupBy("n_tokens").agg(F.count("*").alias("n_documents"))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """For each length of ``histogram``, taken as a context limit:
    ``documents_reaching`` it, ``tokens_reaching`` (all their tokens), and
    ``tokens_cut`` (tokens of all documents when each is cut at the limit)."""
    lengths = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn("tokens", F.col("n_tokens") * F.col("n_documents"))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (
        lengths.groupBy("block").agg(F.sum("n_documents").alias("d"), F.sum("tokens").alias("t"))
        .select("block", F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("d_after"), F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("t_after"), F.sum("t").over(all_blocks).alias("t_all"))
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    reaching = lengths.withColumn("d", F.sum("n_documents").over(within)).withColumn("t", F.sum("tokens").over(within)).join(blocks, "block")
    d, t = F.col("d") + F.col("d_after"), F.col("t") + F.col("t_after")
    return reaching.select(
        "n_tokens", "n_documents", d.alias("documents_reaching"), t.alias("tokens_reaching"), (F.col("t_all") - t + d * F.col("n_tokens")).alias("tokens_cut")
    )


def tokens_at(totals: DataFrame, limit: int) -> int:
    """Tokens of all documents when each is cut at ``limit``, from ``limit_totals``."""
    above = totals.where(F.col("n_tokens") >= limit).orderBy("n_tokens").first()
    below = totals.agg(F.max_by("tokens_cut", "n_tokens")).first()[0] or 0
    if above is None:
        return below
    return above["tokens_cut"] - above["documents_reaching"] * (above["n_tokens"] - limit)


def length_quantile(totals: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed;
    null without documents."""
    n = totals.agg(F.sum("n_documents")).first()[0]
    if not n:
        return None
    return totals.where(n - F.col("documents_reaching") + F.col("n_documents") >= share * n).agg(F.min("n_tokens")).first()[0]
