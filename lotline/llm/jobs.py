"""Jobs that run each operator on a corpus folder, returning one row per document or page.

Large outputs are hashed so that runs can be compared. An empty input table yields no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bool_or,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
)

from lotline.llm import bpe, quality
from lotline.llm.chunks import TOKEN_ID_DTYPE
from lotline.llm.corpus import BYTE_BPE, SENTENCE_PIECES, Corpus, resolve_tokenizer_path
from lotline.llm.decontamination import find_leaks
from lotline.llm.language_model import score_texts
from lotline.llm.main_text import main_text
from lotline.llm.repeats import find_repeats
from lotline.llm.simhash import find_near_duplicates
from lotline.llm.token_files import read_token_files, write_token_files
from lotline.llm.url_reputation import ALLOW, BLOCK, Rule, classify_urls, extract_path
from lotline.llm.word_pieces import count_word_pieces, read_vocabulary
from lotline.operators.skew import lookup_join
from lotline.sources.scratch import materialize, create_scratch_folder

EOS_TOKEN_ID = 0
HOLDOUT_FOLDS, HELD_OUT_FOLD = 7, 2

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    output_dir = output_dir or create_scratch_folder(spark, "tokens")
    tokenizer_file = resolve_tokenizer_path(BYTE_BPE, tokenizer_dir)
    write_token_files(
        Corpus(spark, data_dir).documents, output_dir, tokenizer_file, EOS_TOKEN_ID
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("packed_ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the URL path. A page is bad if
    its document is labelled toxic or low quality. Unmatched pages stay unlabelled.
    """
    corpus = Corpus(spark, data_dir)
    doc_id = regexp_extract(extract_path(col("url")), r"/([0-9]+)(?:/|\.html?)?\z", 1)
    pages = corpus.pages.select(
        "page_id", "url", doc_id.try_cast("long").alias("doc_id")
    )
    is_bad = greatest(col("toxic") == 1, col("quality") == 0)
    doc_labels = corpus.labels.groupBy("doc_id").agg(bool_or(is_bad).alias("bad"))
    labelled_df = lookup_join(
        pages, doc_labels, ["doc_id"], "left", spread_by=["page_id", "url"]
    )
    classified_df = classify_urls(materialize(labelled_df), col("bad"), URL_RULES)
    return classified_df.drop("doc_id", "url", "bad")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    deduplicated_df = find_repeats(Corpus(spark, data_dir).documents, min_bytes=50)
    zero = lit(0).cast("long")
    removed_bytes = aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated_df.select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram or full match with a benchmark item."""
    corpus = Corpus(spark, data_dir)
    return find_leaks(corpus.documents, corpus.benchmark, min_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document quality metrics and check them against thresholds calibrated by language."""
    corpus = Corpus(spark, data_dir)
    language = col("lang")
    metrics_df = quality.measure(corpus.documents.select("doc_id", "text", language))
    metrics_df = materialize(metrics_df.drop("text"))
    calibration = quality.calibrate(metrics_df, corpus.labels, language)
    return quality.apply_quality_rules(metrics_df, calibration, language).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    tokenizer_file = resolve_tokenizer_path(BYTE_BPE, tokenizer_dir)
    docs = Corpus(spark, data_dir).documents
    round_trip = bpe.round_trip(col("text"), tokenizer_file, packed=True).alias("both")
    return docs.select("doc_id", round_trip).select(
        "doc_id",
        (length("both.ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("both.ids", 256).alias("ids_sha256"),
        sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model with one of seven folds held out, then score every document.

    Documents with a null id are never held out.
    """
    fold = crc32(col("doc_id").cast("string")) % HOLDOUT_FOLDS
    scores = score_texts(
        Corpus(spark, data_dir).documents, ~fold.eqNullSafe(HELD_OUT_FOLD)
    )
    return scores.select(
        "doc_id", (~col("training")).alias("held_out"), *scores.columns[2:]
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = Corpus(spark, data_dir).pages
    articles = pages.select("page_id", "url", main_text(col("html")).alias("text"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, word pieces and unknown words in each document."""
    vocabulary = read_vocabulary(resolve_tokenizer_path(SENTENCE_PIECES, tokenizer_dir))
    counts = count_word_pieces(col("text"), vocabulary).alias("counts")
    return (
        Corpus(spark, data_dir)
        .documents.select("doc_id", counts)
        .select("doc_id", "counts.*")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component's min id (Hamming distance <= 4)."""
    groups = find_near_duplicates(
        Corpus(spark, data_dir).documents, shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
