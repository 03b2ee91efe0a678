"""Ingestion of a CSV feed into a raw landing table, before any cleaning or type conversion."""

from collections.abc import Sequence

from lotline.model.feed import HEADERS, SOURCE_ROW_COLUMN, FeedColumn, ColumnKind
from lotline.model.tables import Field
from lotline.operators.numbering import assign_sequential_ids
from lotline.operators.ranges import Ranges
from lotline.sources.csv_feed import bind_columns, open_feed
from lotline.sources.scratch import materialize
from lotline.sources.warehouse import Release, Warehouse

RAW_FEED = "raw_feed"
RAW_QUARANTINE = "raw_quarantine"


def land_feed(
    paths: Sequence[str],
    warehouse: Warehouse,
    headers: Sequence[str] = (SOURCE_ROW_COLUMN, *HEADERS),
) -> Release:
    """Publish the columns in `headers` verbatim, with a 1-based `record_no` in file order.

    Malformed records, such as those with an unterminated quote, go to `raw_quarantine`.
    """
    _, (header, records) = open_feed(warehouse.spark, paths)
    records = materialize(records)
    well_formed = records.filter("NOT malformed")
    (line_ranges,) = Ranges.measure(well_formed, "line_no")
    numbered = assign_sequential_ids(well_formed, line_ranges).rows
    columns = [
        FeedColumn(name, ColumnKind.VERBATIM, Field(name.lower())) for name in headers
    ]
    raw_columns = bind_columns(header, numbered["cells"], columns)
    raw_feed = numbered.select(numbered["id"].alias("record_no"), *raw_columns)
    return warehouse.replace(
        {RAW_FEED: raw_feed, RAW_QUARANTINE: records.filter("malformed")}
    )
