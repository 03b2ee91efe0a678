"""Exact nearest-match search by edit distance that avoids all-pairs comparison within a block.

In a small block, each text is compared with every candidate. Large blocks use an inverted index
of candidate trigrams. Each text is split into non-overlapping chunks of the same length; d edits
can affect at most d chunks, so a candidate within distance d contains at least one of any d + 1
chunks (Qin, Wang, Lu, Xiao and Lin, "Efficient Exact Edit Similarity Query Processing with the
Asymmetric Signature Scheme", 2011). Each text probes the index with its least frequent chunks.
The first pass uses two, which finds all matches within distance 1. The second uses only as many
as are needed to rule out a better match than the current best. A positional filter skips
candidates where the n-gram's offset from the chunk, measured from both the start and the end of
the string, would require too many edits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    levenshtein,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from lotline.operators.reshape import union_all
from lotline.operators.skew import lookup_join
from lotline.session import task_slots
from lotline.sources.scratch import materialize

NGRAM_LENGTH = 3
SMALL_BLOCK_THRESHOLD = 32
FIRST_PASS_DISTANCE = 1

# Every candidate is indexed under this sentinel, as a fallback for texts with no selective chunks.
WHOLE_BLOCK_NGRAM = ""

# Frequent n-grams are salted into buckets of roughly this many candidates.
ROWS_PER_SALT_BUCKET = 256

POSTING_KEYS = ["block", "gram"]


def find_closest_matches(
    texts: DataFrame,
    candidates: DataFrame,
    max_distance: int,
    small_block_threshold: int = SMALL_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return each text's closest candidate in the same block within `max_distance` edits.

    Both inputs need a unique `id`, a `block` and a `text`, and are scanned multiple times. The
    result has the text's `id`, the `match_id` and the `distance`. Ties are broken by lowest id.
    """
    block_sizes = candidates.groupBy("block").agg(count("*").alias("block_rows"))
    block_sizes = block_sizes.join(texts.select("block").distinct(), "block")
    distinct_candidates = materialize(
        lookup_join(candidates, block_sizes, ["block"])
        .groupBy("block", "block_rows", col("text").alias("spelling"))
        .agg(F.min("id").alias("match_id"))
    )
    is_small_block = col("block_rows") <= small_block_threshold
    matches = [
        _compare(
            lookup_join(texts, distinct_candidates.filter(is_small_block), ["block"]),
            max_distance,
        )
    ]
    if not (
        large_block_candidates := distinct_candidates.filter(~is_small_block)
    ).isEmpty():
        matches += _search_large_blocks(texts, large_block_candidates, max_distance)
    return _select_best_matches(union_all(matches))


def _search_large_blocks(
    texts: DataFrame, candidates: DataFrame, max_distance: int
) -> list[DataFrame]:
    ngrams = array_append(_extract_ngrams(col("spelling"), step=1), WHOLE_BLOCK_NGRAM)
    exploded_ngrams = posexplode(ngrams).alias("found_at", "gram")
    postings = candidates.select("block", "match_id", "spelling", exploded_ngrams)
    ngram_counts = materialize(
        postings.groupBy(*POSTING_KEYS).agg(count("*").alias("listed"))
    )
    index = lookup_join(postings, ngram_counts, POSTING_KEYS, spread_by=["match_id"])
    index = index.withColumn(
        "slice", pmod(F.hash("match_id"), _salt_bucket_count())
    ).drop("listed")

    block_sizes = ngram_counts.filter(col("gram") == WHOLE_BLOCK_NGRAM)
    block_sizes = block_sizes.select("block", col("listed").alias("block_rows"))
    chunks = lookup_join(texts, block_sizes, ["block"]).select(
        "*",
        posexplode_outer(_extract_ngrams(col("text"), step=NGRAM_LENGTH)).alias(
            "number", "gram"
        ),
    )
    frequency_rank = row_number().over(
        Window.partitionBy("id").orderBy("listed", "gram", "number")
    )
    chunk_offset = (col("number") * NGRAM_LENGTH).alias("cut_at")
    chunk = when(col("gram").isNotNull(), struct("listed", "gram", chunk_offset))
    queries = materialize(
        lookup_join(chunks, ngram_counts, POSTING_KEYS, "left")
        .fillna({"listed": 0})
        .withColumn("rarity", frequency_rank)
        .filter(col("rarity") <= max_distance + 1)
        .groupBy("id", "block", "text", "block_rows")
        .agg(array_sort(collect_list(chunk)).alias("rarest"))
    )

    initial_radius = min(FIRST_PASS_DISTANCE, max_distance)
    first_pass = materialize(
        _select_best_matches(
            _probe_index(queries, index, lit(initial_radius), max_distance)
        )
    )
    radius = coalesce("distance", lit(max_distance))
    unresolved = queries.join(first_pass.select("id", "distance"), "id", "left").filter(
        radius > initial_radius
    )
    return [first_pass, _probe_index(unresolved, index, radius, max_distance)]


def _probe_index(
    queries: DataFrame, index: DataFrame, radius: Column, max_distance: int
) -> DataFrame:
    """Compare each text with a superset of the candidates within `radius` edits."""
    chunks = F.slice("rarest", 1, radius + 1)
    posting_count = aggregate(
        chunks["listed"], lit(0).cast("bigint"), lambda total, n: total + n
    )
    is_selective = (size(chunks) > radius) & (posting_count < col("block_rows"))
    whole_block_lookup = struct(
        col("block_rows").alias("listed"),
        lit(WHOLE_BLOCK_NGRAM).alias("gram"),
        lit(None).cast("int").alias("cut_at"),
    )
    lookups = inline(when(is_selective, chunks).otherwise(array(whole_block_lookup)))
    probes = (
        queries.select("id", "block", "text", radius.alias("reach"), lookups)
        .filter("listed > 0")
        .withColumn("slice", explode(sequence(lit(0), _salt_bucket_count() - 1)))
    )
    # Comparisons are expensive relative to the data size, so stop Spark from coalescing partitions.
    join_keys = [*POSTING_KEYS, "slice"]
    num_partitions = task_slots(queries.sparkSession)
    probes = probes.withColumn("text_length", length("text")).repartition(
        num_partitions, *join_keys
    )
    index = index.withColumn("length", length("spelling")).repartition(
        num_partitions, *join_keys
    )
    shift = zeroifnull(col("found_at") - col("cut_at"))
    min_edits = F.abs(shift) + F.abs(col("length") - col("text_length") - shift)
    return _compare(
        probes.join(index, join_keys).filter(min_edits <= col("reach")), max_distance
    )


def _extract_ngrams(text: Column, step: int) -> Column:
    """Extract substrings of length `NGRAM_LENGTH`, starting every `step` code points."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{NGRAM_LENGTH}}})).{{{step}}}"), 1)


def _salt_bucket_count() -> Column:
    return ceil(col("listed") / ROWS_PER_SALT_BUCKET)


def _compare(pairs: DataFrame, max_distance: int) -> DataFrame:
    distance = levenshtein("text", "spelling", max_distance).alias("distance")
    return pairs.select("id", distance, "match_id").filter("distance >= 0")


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best_match = F.min(struct("distance", "match_id")).alias("best")
    return matches.groupBy("id").agg(best_match).select("id", "best.*")
