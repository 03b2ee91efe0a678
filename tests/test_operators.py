"""Tests comparing the skew-resistant operators with Spark built-ins or brute-force results."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    rank,
    spark_partition_id,
    when,
)

from lotline.operators import reshape, spelling
from lotline.operators.clipping import sigma_clip
from lotline.operators.components import Shape, connected_components
from lotline.operators.numbering import assign_sequential_ids
from lotline.operators.ranges import Ranges
from lotline.operators.reshape import pin, create_local_dataframe
from lotline.operators.skew import HotKeys, lookup_join
from lotline.operators.spelling import find_closest_matches
from lotline.operators.windows import BucketedWindow, compute_exact_medians
from tests.support.brute_force import edit_distance, find_connected_components
from tests.support.datasets import sorted_values, values

CLUSTER_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with null keys, plus a hot key and a hot value in about half the rows each."""
    rng = random.Random(0)
    rows = [
        (
            id,
            rng.choice(["hot"] * 3 + [None, "a", f"k{id % 97}"]),
            rng.choice([7, id % 50]),
        )
        for id in rng.sample(range(-(2**62), 2**62, 2**30), 6000)
    ]
    return create_local_dataframe(spark, rows, "id bigint, key string, value int")


def get_largest_task_share(df) -> float:
    rows_per_task = Counter(
        task for *_, task in values(df.withColumn("task", spark_partition_id()))
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, skewed, how):
    lookup_df = create_local_dataframe(
        spark, [("hot", 1), ("hot", 2), ("k3", 3), (None, 4)], "key string, x int"
    )
    salted_df = lookup_join(skewed, lookup_df, ["key"], how, rows_per_slice=50)
    assert sorted_values(salted_df) == sorted_values(
        skewed.join(lookup_df, ["key"], how)
    )


def test_salted_join_distributes_hot_and_null_keys(spark, skewed, settings):
    settings(CLUSTER_SHUFFLE_CONFIG)
    lookup_df = create_local_dataframe(spark, [("hot", 1)], "key string, x int")
    assert get_largest_task_share(skewed.join(lookup_df, "key", "left")) > 0.45
    assert (
        get_largest_task_share(
            lookup_join(skewed, lookup_df, ["key"], "left", rows_per_slice=50)
        )
        < 0.1
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "full")


def test_only_frequent_keys_are_hot(skewed):
    assert set(HotKeys.find(skewed, col("key"), rows_per_slice=500).slices) == {
        "hot",
        "a",
    }


def test_ids_are_gapless_and_ordered_regardless_of_partitioning(skewed):
    (ranges,) = Ranges.measure(skewed.withColumnRenamed("id", "position"), "position")
    df = skewed.withColumnRenamed("id", "position").repartition(5)
    numbered = assign_sequential_ids(df, ranges, first_id=10)
    assert [id for _, id in sorted_values(numbered.rows, "position", "id")] == list(
        range(10, 6010)
    )
    assert numbered.next_id == 6010


def test_each_id_series_continues_from_previous_series(spark):
    df = spark.range(1, 7).toDF("n")
    series = {"even": col("n") % 2 == 0, "none": lit(False), "high": col("n") > 4}
    numbered_df = assign_sequential_ids(
        df, *Ranges.measure(df, "n"), series=series
    ).rows
    assert sorted_values(numbered_df, "n", "even", "high") == [
        (1, None, None),
        (2, 1, None),
        (3, None, None),
        (4, 2, None),
        (5, None, 4),
        (6, 3, 5),
    ]


def compute_split_window_metrics(df):
    window = BucketedWindow(df, ["key"], "value", tie_break="id")
    sparse_id = when(col("id") % 3 == 0, col("id"))
    return window.with_columns(
        rank=window.rank(),
        count=window.running_count(sparse_id.isNotNull()),
        previous=window.previous(sparse_id),
        following=window.following(sparse_id),
    )


def test_bucketed_window_matches_native_window(skewed):
    window = Window.partitionBy("key").orderBy("value", "id")
    sparse_id = when(col("id") % 3 == 0, col("id"))
    expected_df = skewed.select(
        "*",
        rank().over(Window.partitionBy("key").orderBy("value")),
        *(function(sparse_id).over(window) for function in (count, lag, lead)),
    )
    assert sorted_values(compute_split_window_metrics(skewed)) == sorted_values(
        expected_df
    )


def test_bucketed_window_distributes_hot_value_within_hot_key(skewed, settings):
    settings(CLUSTER_SHUFFLE_CONFIG)
    assert get_largest_task_share(compute_split_window_metrics(skewed)) < 0.1


def test_medians_are_exact(skewed):
    groups = defaultdict(list)
    df = skewed.withColumn("value", when(col("value") != 7, col("value")))
    for key, value in values(df.dropna(subset="value"), "key", "value"):
        groups[key].append(value)
    expected = {
        (key, len(group), statistics.median(group)) for key, group in groups.items()
    }
    assert set(values(compute_exact_medians(df, ["key"], "value", "id"))) == expected


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(-100, 200)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, n) for n in range(2000, 2300)] + [(5, 5), (9000, 9000)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    expected = [
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    ]
    assert sorted_values(components_df) == sorted(expected)


@pytest.mark.parametrize(
    "links, has_hub, all_stars",
    [
        ([], False, True),
        ([(n, n % 10) for n in range(10, 200)], False, True),
        ([(n, hub) for hub in (1, 2) for n in range(10, 900)] + [(2, 0)], True, False),
        (
            [(9999, n) for n in range(1000, 1900)]
            + [(n + 1000, n) for n in range(900)],
            True,
            False,
        ),
    ],
    ids=["nothing", "stars", "low hubs", "high hub"],
)
def test_connected_components_detects_hubs_and_convergence(
    spark, links, has_hub, all_stars
):
    edges_df = create_local_dataframe(spark, links, "node bigint, other bigint")
    assert Shape.of(edges_df) == (len(links), has_hub, all_stars)
    expected = [
        pair for pair in find_connected_components(links).items() if pair[0] != pair[1]
    ]
    assert sorted_values(connected_components(edges_df, "node", "other")) == sorted(
        expected
    )


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_closest_matches_equal_brute_force_in_small_and_large_blocks(
    spark, max_distance
):
    rng = random.Random(max_distance)

    def generate_word() -> str:
        return "".join(
            rng.choices("abcdé\U0001f3e1\n", k=rng.choice([0, 2, 9, 24, 30]))
        )

    def misspell(text: str) -> str:
        for _ in range(rng.randint(0, 6)):
            pos = rng.randint(0, len(text))
            text = text[:pos] + rng.choice(["", "x"]) + text[pos + rng.randint(0, 1) :]
        return text

    candidates = [
        (n, "crowded" if n % 10 else f"b{n % 40}", generate_word()) for n in range(400)
    ]
    queries = [
        (n, block, misspell(text)) for n, block, text in rng.sample(candidates, 80)
    ]
    expected = []
    for id, block, text in queries:
        best = min(
            (edit_distance(text, candidate), n)
            for n, candidate_block, candidate in candidates
            if candidate_block == block
        )
        expected += [(id, *best)] if best[0] <= max_distance else []

    schema = "id bigint, block string, text string"
    input_dfs = (
        create_local_dataframe(spark, rows, schema) for rows in (queries, candidates)
    )
    assert sorted_values(find_closest_matches(*input_dfs, max_distance)) == sorted(
        expected
    )


def test_fuzzy_matching_prunes_most_pairs_in_large_block(spark, monkeypatch):
    rng = random.Random(0)
    pair_counts = []
    original_compare = spelling._compare
    candidates = [
        (n, "b", "".join(rng.choices("abcd", k=rng.randint(20, 50))))
        for n in range(1000)
    ]
    queries = [(n, "b", f"x{text[:9]}x{text[10:]}") for n, _, text in candidates[:100]]

    def compare_spy(pairs, max_distance):
        pair_counts.append(pairs.count())
        return original_compare(pairs, max_distance)

    monkeypatch.setattr(spelling, "_compare", compare_spy)
    schema = "id bigint, block string, text string"
    input_dfs = (
        create_local_dataframe(spark, rows, schema) for rows in (queries, candidates)
    )
    assert sorted_values(find_closest_matches(*input_dfs, 2)) == [
        (n, 2, n) for n in range(100)
    ]
    assert sum(pair_counts) < 0.05 * len(queries) * len(candidates)


def test_sigma_clip_iterates_until_convergence(spark):
    groups = {
        "cascade": [1.0, 2.0] * 15 + [10.0**power for power in range(2, 14, 2)],
        "at the limit": [0.1] * 9 + [0.7],
        None: [0.1] * 7,
    }
    df = create_local_dataframe(
        spark, [(k, v) for k in groups for v in groups[k]], "k string, v double"
    )
    clipped_df = sigma_clip(df, ["k"], "v", deviations=3)
    assert sorted_values(
        clipped_df, "k", "initial_count", "kept_count", "passes", "max"
    ) == [
        (None, 7, 7, 0, 0.1),
        ("at the limit", 10, 10, 0, 0.7),
        ("cascade", 36, 30, 6, 2.0),
    ]


def test_pin_preserves_all_rows_above_row_limit(spark):
    df = spark.range(reshape.MAX_PINNED_ROWS + 50)
    assert sorted_values(pin(df)) == values(df)
