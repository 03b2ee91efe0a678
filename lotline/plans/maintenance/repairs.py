"""Repair valuation outliers (misplaced decimal points), orphaned rows and duplicate properties."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
    zeroifnull,
)

from lotline.errors import ConstraintError
from lotline.functions.text import is_blank, plain_form
from lotline.model.tables import (
    ATTRIBUTES,
    PROPERTY_KEY,
    PROPERTIES,
    VALUATIONS,
    Tables,
)
from lotline.operators.reshape import union_with_labels, union_all
from lotline.operators.skew import lookup_join
from lotline.operators.windows import compute_exact_medians
from lotline.plans.analytics.identity import cluster_duplicate_properties
from lotline.sources.scratch import materialize
from lotline.sources.warehouse import Draft, Release

OUTLIERS_TABLE = "valuation_outliers"
ORPHAN_OUTCOMES_TABLE = "orphan_outcomes"
MERGED_KEYS_TABLE = "merged_properties"

NEW_KEY = "new_property_id"
MIN_GROUP_VALUES = 3


def quarantine_outliers(
    valuations: DataFrame, draft: Draft, factor: Decimal | int = 5
) -> Release:
    """Publish the valuations, excluding those at least `factor` times above or below their group median.

    The median is computed over positive values per property and type, and requires at least three.
    Full outlier rows are moved to `valuation_outliers`, with the reason in the `outlier` struct.
    """
    group_keys = [PROPERTY_KEY, "valuation_type"]
    value = col("estimated_value")
    median = col("median")
    positive_df = valuations.filter(value > 0).dropna(subset=group_keys)
    medians = compute_exact_medians(positive_df, group_keys, "estimated_value", "id")
    medians = medians.filter(col("group_rows") >= MIN_GROUP_VALUES)
    direction = when(value >= median * factor, "high").when(
        median >= value * factor, "low"
    )
    reason = struct(
        median.cast("decimal(13,3)").alias("median_value"),
        col("group_rows").alias("group_values"),
        direction.alias("direction"),
    )
    outlier = when((value > 0) & direction.isNotNull(), reason).alias("outlier")
    flagged_df = lookup_join(valuations, medians, group_keys, "left").select(
        *valuations.columns, outlier
    )
    draft.replace_apart(VALUATIONS.name, flagged_df, "outlier", OUTLIERS_TABLE)
    return draft.publish()


def relink_orphans(tables: Tables, draft: Draft) -> Release:
    """Relink each orphan whose key, normalized to letters and digits, matches exactly one property.

    `orphan_outcomes` lists every orphan as 'relinked', 'ambiguous' or 'unmatched'.
    """
    normalized_key = plain_form(col(PROPERTY_KEY)).alias("form")
    candidate_count = zeroifnull("candidates")
    key_lookup = tables.properties.groupBy(normalized_key).agg(
        count("*").alias("candidates"),
        when(count("*") == 1, F.min(PROPERTY_KEY)).alias(NEW_KEY),
    )
    child_keys = union_all(
        df.select(PROPERTY_KEY) for df in tables.children().values()
    ).distinct()
    orphan_keys = materialize(
        child_keys.join(tables.properties, PROPERTY_KEY, "left_anti").select(
            PROPERTY_KEY, normalized_key
        )
    )
    matches = lookup_join(
        orphan_keys, key_lookup, ["form"], "left", spread_by=[PROPERTY_KEY]
    )
    key_mapping = materialize(
        matches.select(PROPERTY_KEY, candidate_count.alias("candidates"), NEW_KEY)
    )

    joined_tables = _join_new_keys(tables, key_mapping)
    outcome = when(candidate_count == 1, "relinked").when(
        candidate_count > 1, "ambiguous"
    )
    is_orphan = isnull(PROPERTY_KEY) | isnotnull("candidates")
    orphans = union_with_labels(joined_tables, "table_name").filter(is_orphan)
    outcomes = orphans.select(
        "table_name",
        "id",
        col(PROPERTY_KEY).alias("old_property_id"),
        candidate_count.alias("candidates"),
        outcome.otherwise("unmatched").alias("outcome"),
        NEW_KEY,
    )
    draft.replace_all(
        {**_apply_new_keys(tables, joined_tables), ORPHAN_OUTCOMES_TABLE: outcomes}
    )
    return draft.publish()


def merge_duplicates(tables: Tables, draft: Draft) -> Release:
    """Keep the oldest property in each duplicate cluster and reassign the others' child rows to it.

    Its blank attributes are filled from the oldest member that has them. `merged_properties`
    maps every removed key to the surviving key.
    """
    clusters = materialize(cluster_duplicate_properties(tables.properties))
    members = tables.properties.join(clusters, PROPERTY_KEY)
    is_populated = {name: ~is_blank(col(name).cast("string")) for name in ATTRIBUTES}
    oldest_values = (
        min_by(name, when(is_populated[name], col("id"))).alias(name)
        for name in ATTRIBUTES
    )
    cluster_attributes = (
        members.groupBy("cluster_id").agg(struct(*oldest_values)).toDF("id", "best")
    )
    fill_exprs = {name: coalesce(col("best")[name], name) for name in ATTRIBUTES}
    survivors = (
        tables.properties.join(cluster_attributes, "id")
        .withColumns(fill_exprs)
        .select(*PROPERTIES.columns)
    )

    key_mapping = clusters.select(
        PROPERTY_KEY, col("canonical_property_id").alias(NEW_KEY)
    )
    key_mapping = key_mapping.filter(col(PROPERTY_KEY) != col(NEW_KEY))
    child_tables = _apply_new_keys(tables, _join_new_keys(tables, key_mapping))
    draft.replace_all(
        {PROPERTIES.name: survivors, **child_tables, MERGED_KEYS_TABLE: key_mapping}
    )
    for name, original_df in tables.children().items():
        if draft.table(name).count() != original_df.count():
            raise ConstraintError(
                f"nothing was published, since the size of {name} changed"
            )
    return draft.publish()


def _join_new_keys(tables: Tables, key_mapping: DataFrame) -> dict[str, DataFrame]:
    child_tables = tables.children().items()
    return {
        name: lookup_join(df, key_mapping, [PROPERTY_KEY], "left")
        for name, df in child_tables
    }


def _apply_new_keys(
    tables: Tables, joined_tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    return {
        name: joined_tables[name]
        .withColumn(PROPERTY_KEY, coalesce(NEW_KEY, PROPERTY_KEY))
        .select(*df.columns)
        for name, df in tables.children().items()
    }
