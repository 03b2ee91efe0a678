"""Streaming jobs for valuations: validated ingestion, latest values and monthly totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    trunc,
    when,
)

from lotline.functions.numbers import sum_money
from lotline.model.feed import PRICES
from lotline.model.tables import PROPERTY_KEY, VALUATION_NATURAL_KEY, VALUATIONS
from lotline.operators.constraints import flag_foreign_key_violations
from lotline.operators.reshape import union_all
from lotline.operators.sizing import estimate_partition_count, preaggregate_hot_keys
from lotline.plans.current import filter_valid_valuations
from lotline.plans.maintenance.valuations import without_copies
from lotline.session import cached
from lotline.sources.warehouse import Draft, Layout
from lotline.streaming.runner import StreamJob

ACCEPTED = "accepted_valuations"
REJECTED = "rejected_valuations"
LATEST = "latest_valuations"
MONTHLY = "monthly_valuations"

MONEY = VALUATIONS["estimated_value"].type
MONTH_EXPR = "year(valuation_date) * 100 + month(valuation_date)"

# Batches of up to this many rows broadcast their property keys and dates to filter the history.
SMALL_BATCH = 100_000


def intake(properties: DataFrame) -> StreamJob:
    """Build a job that deduplicates valid valuations and quarantines the rest with an `outcome`.

    Duplicates can arrive years apart, so tracking them in Spark's state store would copy the whole
    table. Instead, accepted rows are partitioned by month. Each batch reads only its own months
    and is compared with rows that have the same dates. Small batches also filter by property.

    A single range shuffle on date both co-locates duplicates and clusters the rows by month.
    """
    outputs = {
        ACCEPTED: Layout(VALUATIONS.schema, partition=MONTH_EXPR),
        REJECTED: Layout(f"{VALUATIONS.schema}, outcome string"),
    }

    def ingest_batch(batch: DataFrame, draft: Draft) -> None:
        value_col = col("estimated_value")
        date_col = col("valuation_date")
        reject_reason = when(value_col.isNull() | (value_col <= 0), "bad_value").when(
            date_col.isNull(), "no_date"
        )
        flagged_df = flag_foreign_key_violations(batch, properties, PROPERTY_KEY)
        outcomes_df = flagged_df.select(
            *batch.columns, coalesce("problem", reject_reason).alias("outcome")
        )
        with cached(outcomes_df):
            new_df = _deduplicate_new_rows(
                outcomes_df.filter("outcome IS NULL").drop("outcome"), draft
            )
            rejected_df = outcomes_df.filter("outcome IS NOT NULL")
            draft.append_all({ACCEPTED: new_df, REJECTED: rejected_df}, arranged=True)

    return StreamJob("valuation_intake", VALUATIONS.schema, outputs, ingest_batch)


def build_latest_valuations_job() -> StreamJob:
    """Build a job that maintains the latest valuation and valuation count per property and type.

    The state store holds one row per property and type, and only rows updated by a batch are
    written. The count increases monotonically, so it also serves as the row version.
    """
    key_columns = [PROPERTY_KEY, "valuation_type"]
    layout = Layout(
        f"{PROPERTY_KEY} string, valuation_type string, id bigint, valuation_date date,"
        f" estimated_value {MONEY}, source string, valuations_seen bigint",
        key=key_columns,
        precedence=["valuations_seen"],
    )

    def aggregate_latest(stream_df: DataFrame) -> DataFrame:
        latest = F.max(struct("valuation_date", "id", "estimated_value", "source"))
        return (
            filter_valid_valuations(stream_df)
            .dropna(subset="valuation_type")
            .groupBy(*key_columns)
            .agg(latest.alias("latest"), count("*").alias("valuations_seen"))
            .select(*key_columns, "latest.*", "valuations_seen")
        )

    def upsert(updated_df: DataFrame, draft: Draft) -> None:
        draft.append(LATEST, updated_df)

    return StreamJob(
        "latest_valuations",
        VALUATIONS.schema,
        {LATEST: layout},
        upsert,
        aggregate_latest,
    )


def build_monthly_totals_job(properties: DataFrame) -> StreamJob:
    """Build a job that maintains the count, sum, min and max of values per month, state and type.

    Each batch is pre-aggregated by property before the state lookup, so a hot key contributes only
    a few rows to the join. The table grows only with the number of months and is overwritten on
    every batch.
    """
    layout = Layout(
        "month_start date, state string, valuation_type string, valuation_count bigint,"
        f" total_value decimal(22,2), min_value {MONEY}, max_value {MONEY}"
    )

    def aggregate_totals(totals_df: DataFrame, *group_columns: str) -> DataFrame:
        return totals_df.groupBy("month_start", *group_columns, "valuation_type").agg(
            F.sum("valuation_count").alias("valuation_count"),
            sum_money("total_value").alias("total_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )

    def update_totals(batch: DataFrame, draft: Draft) -> None:
        row_totals_df = filter_valid_valuations(batch, *PRICES).withColumns(
            {
                "month_start": trunc("valuation_date", "month"),
                "valuation_count": lit(1),
                "total_value": col("estimated_value"),
                "min_value": col("estimated_value"),
                "max_value": col("estimated_value"),
            }
        )
        enriched_df = aggregate_totals(row_totals_df, PROPERTY_KEY).join(
            properties.select(PROPERTY_KEY, "state"), PROPERTY_KEY
        )
        draft.replace(
            MONTHLY,
            aggregate_totals(union_all([enriched_df, draft.table(MONTHLY)]), "state"),
        )

    return StreamJob(
        "monthly_valuations", VALUATIONS.schema, {MONTHLY: layout}, update_totals
    )


def _deduplicate_new_rows(valid_df: DataFrame, draft: Draft) -> DataFrame:
    """Return deduplicated rows that have not been accepted yet, range-partitioned by date."""
    date_col = "valuation_date"
    row_count = valid_df.count()
    lookup_keys_df = (
        valid_df.select(PROPERTY_KEY, date_col)
        if row_count <= SMALL_BATCH
        else valid_df.select(date_col)
    )
    existing_df = draft.table(ACCEPTED, only=broadcast(lookup_keys_df.distinct()))
    preaggregated_df = preaggregate_hot_keys(
        valid_df, VALUATION_NATURAL_KEY, without_copies, row_count
    )
    num_partitions = estimate_partition_count(
        valid_df.sparkSession, row_count + existing_df.count()
    )
    range_columns = [
        date_col,
        *(name for name in VALUATION_NATURAL_KEY if name != date_col),
    ]
    # Existing rows are unioned without an id, so a null id marks a key as already accepted.
    combined_df = union_all(
        [preaggregated_df, existing_df.select(*VALUATION_NATURAL_KEY)]
    ).repartitionByRange(num_partitions, *range_columns)
    is_new = (count("id") == count("*")).alias("unseen")
    return without_copies(combined_df, is_new).filter("unseen").drop("unseen")
