"""Tests for analytics not expressible in SQL, checked against brute force or error bounds."""

import bisect
import math
import random
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from lotline.functions.addresses import ADDRESS_PARTS, STREET_SUFFIXES
from lotline.model.feed import PRICES
from lotline.operators.reshape import create_local_dataframe
from lotline.plans.analytics import identity, jobs, sketches
from lotline.plans.analytics.price_index import compute_repeat_listing_index
from lotline.plans.loading.steps import titled_rows
from lotline.sources.dataset import Dataset
from lotline.specs import build_spec_sql
from tests.support.brute_force import find_connected_components
from tests.support.comparison import assert_same_rows, query_dataset
from tests.support.datasets import (
    frame,
    read_rows,
    sorted_values,
    values,
    write_dataset,
)
from tests.support.plans import get_query_plan

MAPPED_TYPES = {price.valuation_type for price in PRICES}


def test_identity_clusters_match_brute_force_components(spark, data_dir):
    def normalize(text):
        return "".join(c for c in (text or "").lower() if c.isalpha() or c.isdecimal())

    properties = {row["id"]: row for row in read_rows(data_dir, "properties")}
    edges, seen = [(id, id) for id in properties], {}
    for id, row in properties.items():
        for match_key in [
            (normalize(row["property_id"]),),
            (normalize(row["address"]), row["zip_code"]),
        ]:
            edges += [(id, seen.setdefault(match_key, id))] if all(match_key) else []
    root_by_id = find_connected_components(edges)
    sizes = Counter(root_by_id.values())
    expected = [
        (
            properties[id]["property_id"],
            root,
            properties[root]["property_id"],
            sizes[root],
        )
        for id, root in root_by_id.items()
    ]
    assert sorted_values(jobs.property_identity_clusters(spark, data_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_price_index_matches_least_squares_over_all_pairs(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    listings = [
        (row["property_id"], row["valuation_date"], row["id"], row["estimated_value"])
        for row in read_rows(data_dir, "valuations")
        if row["valuation_type"] == "List Price" and (row["estimated_value"] or 0) > 0
    ]
    prices = defaultdict(dict)
    for key, day, _, price in sorted(row for row in listings if None not in row):
        prices[key][date(day.year, (day.month - 1) // 3 * 3 + 1, 1)] = price
    pairs = [pair for history in prices.values() for pair in pairwise(history.items())]
    spans = [(start, end) for (start, _), (end, _) in pairs]
    quarters = sorted({quarter for span in spans for quarter in span})
    design_matrix = np.array(
        [[(q == end) - (q == start) for q in quarters] for start, end in spans]
    )
    log_returns = [math.log(later / earlier) for (_, earlier), (_, later) in pairs]
    log_levels = [0, *np.linalg.lstsq(design_matrix[:, 1:], log_returns)[0]]

    actual = sorted_values(jobs.repeat_listing_index(spark, data_dir))
    assert [row[:2] for row in actual] == list(
        zip(quarters, abs(design_matrix).sum(axis=0), strict=True)
    )
    assert [row[2] for row in actual] == pytest.approx(
        100 * np.exp(log_levels), rel=1e-9
    )


def test_price_index_supports_many_quarters(spark):
    rng = random.Random(0)
    rows = []
    design_matrix = []
    log_returns = []
    spans = [(n, n + 1) for n in range(1000)]
    spans += [sorted(rng.sample(range(1001), 2)) for _ in range(40)]
    for key, span in enumerate(spans):
        prices = rng.randint(90, 110), rng.randint(90, 110)
        rows += [
            {
                "property_id": str(key),
                "valuation_type": "List Price",
                "estimated_value": price,
            }
            | {"valuation_date": date(1800 + quarter // 4, quarter % 4 * 3 + 1, 9)}
            for quarter, price in zip(span, prices, strict=True)
        ]
        design_matrix.append(
            [(quarter == span[1]) - (quarter == span[0]) for quarter in range(1, 1001)]
        )
        log_returns.append(math.log(prices[1] / prices[0]))
    index = sorted_values(
        compute_repeat_listing_index(frame(spark, "valuations", rows))
    )
    expected = [100, *100 * np.exp(np.linalg.lstsq(design_matrix, log_returns)[0])]
    assert [level for *_, level in index] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("local_links", [0, 100], ids=["joined", "in memory"])
def test_price_index_is_null_for_quarters_disconnected_from_base(
    spark, monkeypatch, local_links
):
    monkeypatch.setattr("lotline.plans.analytics.price_index.LOCAL_LINKS", local_links)
    listings = [("A", 1, 100), ("A", 10, 120), ("B", 4, 50), ("B", 7, 60), ("C", 12, 5)]
    rows = [
        {
            "property_id": key,
            "valuation_type": "List Price",
            "estimated_value": Decimal(price),
        }
        | {"valuation_date": date(2023, month, 5)}
        for key, month, price in listings
    ]
    index = sorted_values(
        compute_repeat_listing_index(frame(spark, "valuations", rows))
    )
    assert [level for *_, level in index] == [100, None, None, pytest.approx(120)]
    assert compute_repeat_listing_index(frame(spark, "valuations", rows[-1:])).isEmpty()


@pytest.mark.parametrize("step", [1, 250, 7_000])
def test_comparables_match_spec_for_dense_and_sparse_sizes(spark, tmp_path, step):
    rng = random.Random(step)
    market = {"zip_code": "00501", "property_type": "Condo"}
    listing = {"valuation_type": "List Price", "valuation_date": date(2024, 1, 1)}
    sizes = {
        str(n): 950 + step * rng.randrange(100) + rng.choice([0, 50])
        for n in range(300)
    }
    data_dir = write_dataset(
        tmp_path,
        properties=[
            market | {"property_id": key, "sqft_total": sizes[key]} for key in sizes
        ],
        valuations=[
            listing | {"property_id": str(n), "estimated_value": n} for n in range(120)
        ],
    )
    job = jobs.comparable_properties
    assert_same_rows(
        job(spark, data_dir).toArrow(), query_dataset(data_dir, build_spec_sql(job))
    )


def test_approx_distinct_counts_are_within_three_percent(spark, data_dir):
    keys = defaultdict(list)
    for row in read_rows(data_dir, "valuations"):
        key = row["property_id"]
        valuation_type = row["valuation_type"]
        day = row["valuation_date"]
        if valuation_type in MAPPED_TYPES and None not in (key, day):
            keys[valuation_type, day.replace(day=1)].append(key)
            keys[valuation_type, None].append(key)
    actual = values(jobs.approx_valued_properties(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(
        (*g, len(k)) for g, k in keys.items()
    )
    for valuation_type, month, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(keys[valuation_type, month])), rel=0.03
        )


def test_approx_quantiles_are_input_values_within_rank_error(spark, data_dir):
    states = {
        row["property_id"]: row["state"] for row in read_rows(data_dir, "properties")
    }
    groups = defaultdict(list)
    for row in read_rows(data_dir, "valuations"):
        key, valuation_type, value = (
            row["property_id"],
            row["valuation_type"],
            row["estimated_value"],
        )
        if key in states and valuation_type in MAPPED_TYPES and (value or 0) > 0:
            bisect.insort(groups[states[key], valuation_type], value)
    actual = values(jobs.approx_value_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(
        (*g, len(v)) for g, v in groups.items()
    )
    for state, valuation_type, count, *estimates in actual:
        for quantile, estimate in zip(
            sketches.QUANTILES.values(), estimates, strict=True
        ):
            ranks = [
                rank
                for rank, value in enumerate(groups[state, valuation_type], 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_stratified_sample_has_exact_size_per_state(spark, data_dir):
    properties = read_rows(data_dir, "properties")
    sizes = Counter(row["state"] for row in properties)
    sample = values(jobs.audit_sample_by_state(spark, data_dir))
    assert Counter(row[1] for row in set(sample)) == {
        s: -(-n // 50) for s, n in sizes.items()
    }
    population = {
        (r["property_id"], r["state"], r["address"], sizes[r["state"]])
        for r in properties
    }
    assert set(sample) <= population and len(set(sample)) == len(sample)


def test_sample_is_deterministic_per_seed_and_unbiased_by_id(spark):
    properties_df = frame(
        spark, "properties", [{"property_id": str(n)} for n in range(20_000)]
    )
    sample = sorted_values(sketches.sample_by_state(properties_df))
    shuffled_df = properties_df.orderBy(desc("id")).repartition(7)
    assert sorted_values(sketches.sample_by_state(shuffled_df)) == sample
    assert sorted_values(sketches.sample_by_state(properties_df, seed=1)) != sample
    assert sum(int(row[0]) < 10_000 for row in sample) == pytest.approx(200, abs=40)


ADDRESSES = {
    "12 North Élm Street Apt. 4b St. Louis, mo 63101-1234": "12|N ELM ST|4B|ST LOUIS|MO|63101",
    "12 n elm st #4B, St Louis MO 63101 (rear)": "12|N ELM ST|4B|ST LOUIS|MO|63101",
    "12 Main Street St Louis,\nMO 63101": "12|MAIN ST||ST LOUIS|MO|63101",
    "7 Old Court Street NW, Lee's Ferry": "7|OLD CT ST NW||LEES FERRY||",
    "5 Court St Aton TX 00501": "5|CT ST||ATON|TX|00501",
    '\U0001f3e1 9 Oak Ct 06510 "rear lot" \\': "9|OAK CT||||06510",
    "12345 1/2 Broadway Suite 7, Aton, NY": "12345 1/2|BROADWAY|7|ATON|NY|",
    "Lot at 8 Fir Avenue": "8|FIR AVE||||",
    "TBD": "|||||",
    "": "|||||",
}


def test_addresses_are_parsed_into_standardized_parts(spark):
    df = create_local_dataframe(spark, zip(ADDRESSES), "title string")
    null_columns = dict.fromkeys(
        ("address", "city", "state", "zip"), lit(None).cast("string")
    )
    actual = values(
        identity.standardize_addresses(df.withColumns(null_columns)),
        "title",
        *ADDRESS_PARTS,
    )
    assert {
        title: "|".join(p or "" for p in parts) for title, *parts in actual
    } == ADDRESSES


def test_address_key_falls_back_to_address_columns_when_title_is_incomplete(spark):
    rows = [
        ("1 Elm Street, Aton", None, None, None, " 00501 "),
        ("TBD", "1 ELM ST Aton, TX 00501", "Elsewhere", "NY", "99999"),
        ("1 Elm St.", "1 Elm St Aton TX 00501", None, None, None),
        ("1 Elm St", None, "aton", "tx", "501"),
        ("1 Elm St", None, None, None, None),
    ]
    schema = "title string, address string, city string, state string, zip string"
    keys = values(
        identity.standardize_addresses(create_local_dataframe(spark, rows, schema)),
        "address_key",
    )
    assert keys == [("1|ELM ST||00501",)] * 3 + [("1|ELM ST||ATON TX",), (None,)]


def test_each_titled_row_and_property_has_one_standardized_address(spark, data_dir):
    source_rows = query_dataset(data_dir, build_spec_sql(titled_rows))[
        "source_row"
    ].to_pylist()
    stored_ids = [row["id"] for row in read_rows(data_dir, "properties")]
    expected = [
        *(("feed", row) for row in source_rows),
        *(("stored", id) for id in stored_ids),
    ]
    actual = sorted_values(jobs.address_standardization(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(expected)


def test_street_addresses_parsed_from_titles_match_feed(spark, sample_dir):
    def standardize(text):
        unaccented = (
            unicodedata.normalize("NFD", text).encode("ascii", "ignore").decode()
        )
        words = unaccented.upper().split()
        return " ".join(STREET_SUFFIXES.get(word, word) for word in words)

    null_columns = dict.fromkeys(
        ("address", "city", "state", "zip"), lit(None).cast("string")
    )
    feed_df = Dataset(spark, sample_dir).feed.withColumnRenamed(
        "property_title", "title"
    )
    with_address_df = feed_df.filter(
        "title RLIKE '[0-9]{5}' AND street_address RLIKE '^[0-9]+ [A-Z]'"
    )
    parsed_df = identity.standardize_addresses(
        with_address_df.select("title", "street_address").withColumns(null_columns)
    )
    matches = [
        f"{number} {street}{f' UNIT {unit}' if unit else ''}" == standardize(expected)
        for expected, number, street, unit in values(
            parsed_df, "street_address", *ADDRESS_PARTS[:3]
        )
    ]
    assert len(matches) > 1500 and sum(matches) / len(matches) > 0.97


def test_portfolio_value_partition_count_scales_with_history_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lotline.operators.sizing.ROWS_PER_TASK", 20)
    rng = random.Random(3)
    types = sorted(MAPPED_TYPES)
    history = [
        {
            "property_id": rng.choice(["0", str(rng.randrange(150))]),
            "valuation_type": rng.choice(types),
            "valuation_date": date(rng.randint(2020, 2025), rng.choice([1, 3, 12]), 31),
            "estimated_value": rng.randrange(1_000),
        }
        for _ in range(2_600)
    ]
    properties = [{"property_id": str(key)} for key in range(100)]
    data_dir = write_dataset(tmp_path, properties=properties, valuations=history)
    result_df = jobs.portfolio_value_as_of(spark, data_dir)
    assert re.search(
        r"hashpartitioning\(property_id#\d+, 130\)", get_query_plan(result_df)
    )
    assert_same_rows(
        result_df.toArrow(),
        query_dataset(data_dir, build_spec_sql(jobs.portfolio_value_as_of)),
    )
