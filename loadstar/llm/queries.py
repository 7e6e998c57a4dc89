"""The operators of this package, applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads whole tables and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.archives import normalise_archives, page_of, read_index, read_records, write_archives
from loadstar.llm.licenses import find_licenses
from loadstar.llm.mixing import taken_words
from loadstar.llm.near_copies import near_copy_components
from loadstar.llm.phrases import collocations
from loadstar.llm.pieces import decode_pieces, encode_pieces
from loadstar.llm.quality import judge_quality
from loadstar.llm.repeated_lines import repeated_lines
from loadstar.llm.surrogates import pseudonymise
from loadstar.llm.token_counts import length_histogram, limit_totals
from loadstar.llm.top_products import top_products
from loadstar.llm.toxicity import fit_toxicity, score_toxicity
from loadstar.runtime import new_run_dir
from loadstar.sources.tables import read_table

# For these reports only: real data needs a key of its own.
REPORT_KEY = b"surrogates of the report"


def held_out(id_column: str = "doc_id"):
    """A fifth of all ids, kept out of every training."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labels of four fifths."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity(documents, labels.where(~held_out()))
    scored = score_toxicity(documents.select("doc_id", "text"), model, to="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best encodings of every document, and whether decoding the best restores its text."""
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), n=10, keep=("doc_id", "text"))
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decode_pieces(encoded, to="decoded").withColumn("restored", restored).drop("text", "decoded")


def token_length_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens for every context limit."""
    return limit_totals(length_histogram(read_table(spark, data_dir, "documents")))


def repeated_line_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that near copies elsewhere make redundant."""
    return repeated_lines(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and the quality verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets."""
    return pseudonymise(read_table(spark, data_dir, "documents"), REPORT_KEY).select("doc_id", "text", "entities")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix to target weights takes."""
    return taken_words(read_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copy_components(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language."""
    return collocations(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in an archive with an index gives it back."""
    folder = new_run_dir(spark, "archived_pages")
    write_archives(read_table(spark, data_dir, "pages"), f"{folder}/whole").write.parquet(f"{folder}/written")
    normalise_archives(spark.read.parquet(f"{folder}/written"), f"{folder}/records").write.parquet(f"{folder}/normalised")
    records = read_records(read_index(spark.read.parquet(f"{folder}/normalised")))
    # A record that holds its page's content speaks for itself, not by what it states.
    return records.select(
        page_of("record_id").cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "size").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"),
        "record_type",
        page_of("refers_to").cast("long").alias("refers_to"),
    )
