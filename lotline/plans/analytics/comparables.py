"""Exact nearest-neighbour search for priced comparables by size, robust to skewed zip codes.

Properties with the same zip, type and size share their nearest neighbours, apart from
self-matches, so the search runs over distinct sizes. Each size keeps its few oldest priced
properties and checks only the few nearest priced sizes below and above it, avoiding a pairwise
self-join. Sizes are partitioned into fixed-width bands, and each band is joined with the nearest
listings beyond its lower and upper bounds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    isnotnull,
    isnull,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lotline.functions.text import has_text
from lotline.model.feed import LIST_PRICE
from lotline.model.tables import PROPERTY_KEY
from lotline.operators.reshape import top_per_key
from lotline.operators.skew import lookup_join
from lotline.plans.current import get_latest_values
from lotline.sources.scratch import materialize

BAND_WIDTH_SQFT = 1_000

MARKET_KEYS = ["zip_code", "property_type"]
BAND_KEYS = [*MARKET_KEYS, "band_start"]
SIZE_KEYS = [*MARKET_KEYS, "sqft_total"]


def find_comparables(
    properties: DataFrame, valuations: DataFrame, count: int = 5
) -> DataFrame:
    """Find each property's `count` priced comparables: same zip and type, closest in size.

    Ties are broken by lowest id.
    """
    has_market_keys = has_text(col("zip_code")) & has_text(col("property_type"))
    subjects = properties.filter(has_market_keys & (col("sqft_total") > 0)).select(
        "id", PROPERTY_KEY, *SIZE_KEYS
    )
    with_prices = subjects.join(
        get_latest_values(valuations, LIST_PRICE), PROPERTY_KEY, "left"
    )
    # Fetch one extra neighbour, since a priced property can match itself.
    nearest = _find_nearest_per_size(
        materialize(_sizes(with_prices, count + 1)), count + 1
    )

    comparables = F.slice(
        F.filter("nearest", lambda listing: listing["id"] != col("id")), 1, count
    )
    with_neighbours = lookup_join(subjects, nearest, SIZE_KEYS)
    return with_neighbours.select(
        "*", posexplode(comparables).alias("at", "comp")
    ).select(
        PROPERTY_KEY,
        (col("at") + 1).alias("comp_rank"),
        col("comp")[PROPERTY_KEY].alias("comp_property_id"),
        F.abs(col("comp.sqft_total") - col("sqft_total")).alias("sqft_gap"),
        col("comp.list_price").alias("comp_price"),
    )


def _sizes(with_prices: DataFrame, count: int) -> DataFrame:
    """Collect the `count` oldest priced `listings` per market and size, or null if there are none."""
    listing = when(
        isnotnull("list_price"), struct("id", PROPERTY_KEY, "sqft_total", "list_price")
    )
    return (
        top_per_key(with_prices, SIZE_KEYS, [isnull("list_price"), "id"], count)
        .groupBy(*SIZE_KEYS)
        .agg(_null_if_empty(collect_list(listing)).alias("listings"))
        .withColumn(
            "band_start", floor(col("sqft_total") / BAND_WIDTH_SQFT) * BAND_WIDTH_SQFT
        )
    )


def _find_nearest_per_size(sizes: DataFrame, count: int) -> DataFrame:
    """Return the `count` closest listings for each size in the array column `nearest`."""
    band_start = col("band_start")
    band_listings = _null_if_empty(flatten(collect_list("listings")))
    boundary_listings = sizes.groupBy(*BAND_KEYS).agg(
        _select_closest_listings(band_listings, band_start, count).alias("smallest"),
        _select_closest_listings(
            band_listings, band_start + BAND_WIDTH_SQFT, count
        ).alias("largest"),
    )
    cross_band = boundary_listings.select(
        *BAND_KEYS,
        _collect_adjacent_listings(
            "lag", "largest", MARKET_KEYS, "band_start", count
        ).alias("below"),
        _collect_adjacent_listings(
            "lead", "smallest", MARKET_KEYS, "band_start", count
        ).alias("above"),
    ).withColumns({side: F.slice(side, 1, count) for side in ("below", "above")})

    in_band = (
        _collect_adjacent_listings(fn, "listings", BAND_KEYS, "sqft_total", count)
        for fn in ("lag", "lead")
    )
    candidates = _concat_arrays(col("listings"), *in_band, col("below"), col("above"))
    nearest = _select_closest_listings(
        col("candidates"), col("sqft_total"), count
    ).alias("nearest")
    return (
        sizes.join(cross_band, BAND_KEYS)
        .withColumn("candidates", candidates)
        .select(*SIZE_KEYS, nearest)
    )


def _collect_adjacent_listings(
    offset_fn: str, column: str, keys: Sequence[str], order_by: str, count: int
) -> Column:
    """Concatenate listings from the previous or next `count` non-null rows, nearest row first."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"
    offset_exprs = (
        f"{offset_fn}({column}, {n}) IGNORE NULLS OVER ({window})"
        for n in range(1, count + 1)
    )
    return _concat_arrays(*map(expr, offset_exprs))


def _select_closest_listings(
    listings: Column, target_sqft: Column, count: int
) -> Column:
    """Return the `count` listings closest to `target_sqft`, ordered by distance and then id."""

    def with_distance(listing: Column) -> Column:
        return struct(
            F.abs(listing["sqft_total"] - target_sqft).alias("gap"),
            listing.alias("listing"),
        )

    return F.slice(sort_array(transform(listings, with_distance)), 1, count)["listing"]


def _concat_arrays(*arrays: Column) -> Column:
    return flatten(array_compact(F.array(*arrays)))


def _null_if_empty(array: Column) -> Column:
    return when(size(array) > 0, array)
