"""Config-driven load, with target tables defined in a file instead of in code.

The file is a CSV with one row per target column. `fields.csv` in this package covers every
feed column and serves as an example.

    table, column   target table and column
    grain           'title': first row per title; 'row': every row with a value for this table
    header          source column in the feed
    kind            'verbatim', 'text', 'whole' or 'money'
    type            for money, a decimal type (default: decimal(12,2))
    max_length      for text, the maximum length; rows that exceed it are quarantined
    floor           for numbers, the exclusive lower bound (default: 0)

Every table also gets `id`, `property_id`, `source_row` and `created_at`.
"""

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit

from lotline.errors import LotlineError
from lotline.functions.literals import timestamp
from lotline.model.feed import SOURCE_ROW_COLUMN, TITLE, FeedColumn, ColumnKind
from lotline.model.tables import PROPERTY_KEY, Field
from lotline.operators.numbering import assign_sequential_ids
from lotline.operators.ranges import Ranges
from lotline.operators.reshape import explode_records, first_per_key, union_with_labels
from lotline.plans.feed.cells import stored
from lotline.plans.feed.cleaning import reject_reason
from lotline.plans.feed.records import REASON_COLUMN
from lotline.plans.loading.refresh import QUARANTINE
from lotline.session import cached, run_in_parallel
from lotline.sources.warehouse import Release, Warehouse

NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
DECIMAL_TYPE_PATTERN = re.compile(r"decimal\(\d+,\d+\)")
DEFAULT_TYPES = {ColumnKind.WHOLE: "int", ColumnKind.MONEY: "decimal(12,2)"}
GRAINS = ("title", "row")
RESERVED_COLUMNS = ("id", PROPERTY_KEY, SOURCE_ROW_COLUMN, "created_at")


@dataclass(frozen=True)
class TargetTable:
    """A target table defined in the field configuration."""

    name: str
    grain: str
    columns: tuple[FeedColumn, ...]


def parse_config(text: str) -> list[TargetTable]:
    """Parse and validate a field configuration."""
    targets: dict[str, TargetTable] = {}
    for line_number, config_row in enumerate(
        csv.DictReader(text.splitlines()), start=2
    ):
        try:
            target = targets.get(
                config_row["table"],
                TargetTable(config_row["table"], config_row["grain"], ()),
            )
            targets[target.name] = _extend(target, config_row)
        except (KeyError, TypeError, ValueError) as error:
            raise LotlineError(
                f"field configuration, line {line_number}: {error}"
            ) from error
    if not targets:
        raise LotlineError("the field configuration names no column")
    return list(targets.values())


def load_default_config() -> list[TargetTable]:
    return parse_config(
        resources.files(__package__).joinpath("fields.csv").read_text("utf-8")
    )


def get_feed_columns(targets: Sequence[TargetTable]) -> list[FeedColumn]:
    """Return the title column and every feed column used by the target tables."""
    return [TITLE, *(column for target in targets for column in target.columns)]


def load_configured_tables(
    feed: DataFrame,
    targets: Sequence[TargetTable],
    warehouse: Warehouse,
    run_time: datetime,
) -> Release:
    """Overwrite the configured tables in a single release and quarantine invalid rows."""
    columns = get_feed_columns(targets)
    missing_columns = {column.name for column in columns} - set(feed.columns)
    feed = feed.withColumns(dict.fromkeys(missing_columns, lit(None).cast("string")))
    draft = warehouse.draft()
    with cached(
        feed.withColumn(REASON_COLUMN, reject_reason(feed, columns))
    ) as validated:
        (row_ranges,) = Ranges.measure(validated, SOURCE_ROW_COLUMN)
        loadable = validated.filter(col(REASON_COLUMN).isNull())
        run_in_parallel(
            warehouse.spark,
            lambda target: draft.replace(
                target.name, _build_target_table(loadable, target, row_ranges, run_time)
            ),
            targets,
        )
        draft.replace(QUARANTINE, validated.filter(col(REASON_COLUMN).isNotNull()))
    return draft.publish()


def build_completeness_report(
    release: Release, targets: Sequence[TargetTable]
) -> DataFrame:
    """Report each configured column's source, type, table row count and non-null count."""

    def profile_table(target: TargetTable) -> DataFrame:
        columns = (TITLE, *target.columns)
        counts = release.table(target.name).agg(
            count("*").alias("records"),
            array(*(count(column.stored.name) for column in columns)).alias("filled"),
        )
        column_stats = explode_records(
            {
                "column_name": column.stored.name,
                "feed_column": column.header,
                "data_type": column.stored.type,
                "records": col("records"),
                "filled_cells": col("filled")[index],
            }
            for index, column in enumerate(columns)
        )
        return counts.select(column_stats)

    return union_with_labels(
        {target.name: profile_table(target) for target in targets}, "table_name"
    )


def _build_target_table(
    feed: DataFrame, target: TargetTable, row_ranges: Ranges, run_time: datetime
) -> DataFrame:
    column_names = [column.stored.name for column in target.columns]
    typed_columns = (
        stored(column).alias(column.stored.name) for column in (TITLE, *target.columns)
    )
    rows = feed.select(SOURCE_ROW_COLUMN, *typed_columns)
    if target.grain == "title":
        rows = first_per_key(rows, [PROPERTY_KEY], SOURCE_ROW_COLUMN)
    else:
        rows = rows.dropna("all", subset=column_names)
    created_at = timestamp(run_time).alias("created_at")
    return assign_sequential_ids(rows, row_ranges).rows.select(
        "id", PROPERTY_KEY, SOURCE_ROW_COLUMN, *column_names, created_at
    )


def _extend(target: TargetTable, config_row: dict[str, str]) -> TargetTable:
    """Validate a configuration row and return a copy of the target with that column appended."""
    kind = ColumnKind(config_row["kind"])
    name = config_row["column"]
    used_names = (*RESERVED_COLUMNS, *(column.stored.name for column in target.columns))
    if not NAME_PATTERN.fullmatch(target.name) or target.name == QUARANTINE:
        raise ValueError(f"{target.name!r} cannot name a table")
    if not NAME_PATTERN.fullmatch(name) or name in used_names:
        raise ValueError(f"{name!r} cannot name a new column of {target.name}")
    if not NAME_PATTERN.fullmatch(config_row["header"].lower()):
        raise ValueError(
            f"the header {config_row['header']!r} is not letters, digits and underscores"
        )
    if config_row["grain"] not in GRAINS or config_row["grain"] != target.grain:
        raise ValueError(
            f"all lines of {target.name} need the same grain, one of {GRAINS}"
        )
    if config_row.get("type") and not (
        kind is ColumnKind.MONEY and DECIMAL_TYPE_PATTERN.fullmatch(config_row["type"])
    ):
        raise ValueError("only money takes a type, such as decimal(10,2)")
    stored_type = config_row.get("type") or DEFAULT_TYPES.get(kind, "string")
    field = Field(
        name,
        stored_type,
        int(config_row["max_length"]) if config_row.get("max_length") else None,
    )
    column = FeedColumn(
        config_row["header"], kind, field, int(config_row.get("floor") or 0)
    )
    return TargetTable(target.name, target.grain, (*target.columns, column))
