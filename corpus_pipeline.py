"""A training corpus from raw documents: drop toxic ones, remove repeated lines,
keep one of each group of near copies, mix the sources to their target weights,
and encode the texts.

Each stage takes ``(spark, docs, data_dir)``; its result is written and read
back as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadstar.llm.mixing import mix_sources
from loadstar.llm.near_copies import drop_near_copies
from loadstar.llm.pieces import encode_pieces
from loadstar.llm.queries import held_out
from loadstar.llm.repeated_lines import drop_repeated_lines
from loadstar.llm.toxicity import fit_toxicity, score_toxicity
from loadstar.runtime import new_run_dir
from loadstar.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier, learnt from the labelled ones, doesn't find toxic."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model, to="_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one holds already."""
    return drop_repeated_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of the documents."""
    return encode_pieces(docs, n=2, keep=("doc_id", "source"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("n-gram Jaccard join", drop_copies),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
