"""A repeat-listing price index, based on Bailey, Muth and Nourse (1963).

Comparing each property only with itself controls for changes in the property mix. Spark
aggregates listing pairs into a count and a sum per pair of quarters. These are sufficient
statistics for least squares, and their number depends only on the date range. The normal
equations are solved by the conjugate gradient method, using driver-side vectors with one entry
per quarter.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    lag,
    log,
    trunc,
    unix_date,
)

from lotline.functions.numbers import ratio
from lotline.model.feed import LIST_PRICE
from lotline.model.tables import PROPERTY_KEY
from lotline.operators.reshape import explode_records, create_local_dataframe
from lotline.plans.current import latest_value, filter_valid_valuations
from lotline.sources.scratch import materialize

BASE_INDEX = 100.0

# Matrix-vector products run on the driver for up to this many edges, and as a Spark join above it.
LOCAL_LINKS = 4_000_000
TOLERANCE = 1e-13

Vector = np.ndarray


def compute_repeat_listing_index(valuations: DataFrame) -> DataFrame:
    """Compute each quarter's `price_index` and the number of listing `pairs` that involve it.

    The index is 100 in the first quarter, and null for quarters that no chain of pairs connects
    to the first.
    """
    start = col("start")
    end = col("end")
    log_change = col("change")
    directions = [(start, end, -log_change), (end, start, log_change)]
    directed_edges = explode_records(
        dict(zip(("quarter", "other", "gain"), edge, strict=True))
        for edge in directions
    )
    edges = materialize(
        _aggregate_listing_pairs(valuations).select("pairs", directed_edges)
    )
    totals = (
        edges.groupBy("quarter")
        .agg(F.sum("pairs"), F.sum("gain"), count("*"))
        .toArrow()
    )
    quarters, pair_counts, log_changes, degrees = (
        column.to_numpy() for column in totals.sort_by("quarter")
    )

    log_levels = _solve_log_levels(
        _build_neighbour_sum_fn(edges, quarters, degrees.sum()),
        pair_counts,
        log_changes,
    )
    levels = [
        None if np.isnan(log_level) else BASE_INDEX * np.exp(log_level)
        for log_level in log_levels
    ]
    index_rows = zip(quarters.tolist(), pair_counts.tolist(), levels, strict=True)
    index = create_local_dataframe(
        valuations.sparkSession, index_rows, "day int, pairs bigint, index double"
    )
    return index.select(
        date_from_unix_date("day").alias("quarter_start"),
        "pairs",
        col("index").alias("price_index"),
    )


def _aggregate_listing_pairs(valuations: DataFrame) -> DataFrame:
    """Count consecutive listing pairs and sum their log price changes by start and end quarter."""
    quarter = unix_date(trunc("valuation_date", "quarter")).alias("end")
    prices = filter_valid_valuations(valuations, LIST_PRICE).groupBy(
        PROPERTY_KEY, quarter
    )
    window = Window.partitionBy(PROPERTY_KEY).orderBy("end")
    pairs = prices.agg(latest_value().alias("price")).select(
        lag("end").over(window).alias("start"),
        "end",
        log(ratio(col("price"), lag("price").over(window))).alias("change"),
    )
    return (
        pairs.dropna()
        .groupBy("start", "end")
        .agg(count("*").alias("pairs"), F.sum("change").alias("change"))
    )


def _build_neighbour_sum_fn(
    edges: DataFrame, quarters: Vector, edge_count: int
) -> Callable[[Vector], Vector]:
    """Build a function that sums the values of each quarter's neighbours, weighted by pair count."""
    if edge_count <= LOCAL_LINKS:
        local_edges = edges.toArrow()
        src, dst = (
            np.searchsorted(quarters, local_edges[column])
            for column in ("quarter", "other")
        )
        weights = local_edges["pairs"].to_numpy()
        return lambda values: np.bincount(src, weights * values[dst])

    def sum_via_join(values: Vector) -> Vector:
        vector = edges.sparkSession.createDataFrame(
            pa.table({"other": quarters, "value": values})
        )
        weighted_sum = F.sum(col("pairs") * col("value")).alias("total")
        sums = edges.join(vector, "other").groupBy("quarter").agg(weighted_sum)
        return sums.toArrow().sort_by("quarter")["total"].to_numpy()

    return sum_via_join


def _solve_log_levels(
    sum_neighbours: Callable[[Vector], Vector], pair_counts: Vector, log_changes: Vector
) -> Vector:
    """Solve for each quarter's log level: 0 for the first, and NaN for any not connected to it.

    The system matrix is the Laplacian of the quarter graph, with a Jacobi (diagonal) preconditioner.
    """
    is_base = visited = frontier = np.arange(len(pair_counts)) == 0
    while frontier.any():
        frontier = (sum_neighbours(frontier.astype(float)) > 0) & ~visited
        visited = visited | frontier

    free_mask = visited & ~is_base
    log_levels = np.zeros(len(pair_counts))
    residual = log_changes * free_mask
    direction = residual / pair_counts
    error = initial_error = residual @ direction
    while error > TOLERANCE**2 * initial_error:
        laplacian_product = (
            pair_counts * direction - sum_neighbours(direction)
        ) * free_mask
        step = error / (direction @ laplacian_product)
        log_levels = log_levels + step * direction
        residual = residual - step * laplacian_product
        error, previous_error = residual @ (residual / pair_counts), error
        direction = residual / pair_counts + error / previous_error * direction
    return np.where(visited, log_levels, np.nan)
