"""Convert raw documents to training token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the previous stage's output and the corpus directory, which holds the labels and
benchmark. All stages except the last preserve the input columns. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from lotline.llm import bpe
from lotline.llm.corpus import BYTE_BPE, Corpus, resolve_tokenizer_path
from lotline.llm.decontamination import remove_leaks
from lotline.llm.quality import filter_quality
from lotline.llm.repeats import remove_repeats
from lotline.llm.simhash import drop_near_duplicates
from lotline.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, or fail the base rules or per-language thresholds."""
    return filter_quality(docs, Corpus(spark, sf_dir).labels, stratum=col("lang"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 bytes or more from all but the first document with them."""
    return _update_char_counts(remove_repeats(docs, min_bytes=50))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove word 10-grams that match a benchmark item, and full matches of shorter items."""
    return _update_char_counts(
        remove_leaks(docs, Corpus(spark, sf_dir).benchmark, min_words=10)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count, and whether the round trip is lossless."""
    encoded = bpe.round_trip(col("text"), resolve_tokenizer_path(BYTE_BPE)).alias(
        "both"
    )
    return docs.select("doc_id", "text", encoded).select(
        "doc_id",
        col("both.ids").alias("token_ids"),
        (col("both.decoded") == coalesce("text", lit(""))).alias("lossless"),
        size("both.ids").cast("long").alias("n_tokens"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on a corpus in order, materializing each stage's output to Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
