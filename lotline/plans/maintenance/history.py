"""Build an SCD Type 2 property history from the change log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from lotline.model.tables import ATTRIBUTES, CHANGE_TYPES, PROPERTY_KEY
from lotline.operators.windows import BucketedWindow
from lotline.sources.scratch import materialize


def build_version_history(changes: DataFrame) -> DataFrame:
    """Return one row per version with its number, opening change ID, validity period and attributes.

    A property's state after a change is that change's attributes, or null after a delete.
    No-op changes are dropped, which also deduplicates redelivered changes. Every other change
    closes the previous version and, unless it is a delete, opens a new one.
    """
    state = when(col("change_type") != "delete", struct(*ATTRIBUTES))
    change_log = changes.filter(col("change_type").isin(*CHANGE_TYPES))
    change_log = change_log.select(
        PROPERTY_KEY, "changed_at", "change_id", state.alias("after")
    ).distinct()

    def build_window(df: DataFrame) -> BucketedWindow:
        return BucketedWindow(df, [PROPERTY_KEY], "changed_at", tie_break="change_id")

    after = col("after")
    log_window = build_window(materialize(change_log))
    lagged_df = log_window.with_columns(before=log_window.previous(after))
    effective_changes = lagged_df.filter(~after.eqNullSafe(col("before"))).drop(
        "before"
    )
    effective_window = build_window(materialize(effective_changes))
    periods = effective_window.with_columns(
        version_no=effective_window.running_count(after.isNotNull()),
        valid_to=effective_window.following(col("changed_at")),
    )
    return periods.filter(after.isNotNull()).select(
        PROPERTY_KEY,
        col("version_no").cast("int"),
        "change_id",
        col("changed_at").alias("valid_from"),
        "valid_to",
        "after.*",
    )
