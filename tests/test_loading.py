"""Tests for warehouse state after successful, rejected, failed and repeated loads."""

import logging
from decimal import Decimal

import pytest

from lotline.errors import LotlineError
from lotline.plans.loading import field_config
from lotline.plans.loading.reset import reset_database
from lotline.plans.maintenance.valuations import append_feed_prices
from lotline.sources.catalog import scratch_database
from lotline.sources.dataset import RUN_TIME
from tests.support.datasets import frame, sorted_values, values

ROWS = [
    {
        "property_title": "A",
        "hoa": "10",
        "underwriting_rehab": "5",
        "list_price": "9",
        "arv": "8",
    },
    {"property_title": "B", "hoa": "20", "list_price": "7"},
    {"hoa": "1e20"},
]
OVERSIZE_ROW = {"property_title": "C", "zip": "12345-67890", "bed": "3e9"}


def collect_tables(release):
    return [sorted_values(df) for df in release.tables]


def test_reset_does_not_drop_managed_tables(spark, warehouse):
    with scratch_database(spark) as database:
        spark.range(3).write.saveAsTable(database.qualify("properties"))
        with pytest.raises(LotlineError, match="not external"):
            reset_database(warehouse, database)
        assert database.table("properties").count() == 3


def test_load_applies_field_config(spark, warehouse):
    targets = field_config.parse_config(
        "table,grain,header,column,kind,type,max_length,floor\n"
        "site,title,Market,area,text,,3,\n"
        "site,title,Pool,pool,text,,,\n"
        'fees,row,HOA,fee,money,"decimal(3,1)",,5\n'
    )
    rows = [("A", " ab ", "7.25"), ("A", "cd", "5"), ("A", None, "9")]
    rows += [("B", "long", "6"), ("C", "", "100")]
    columns = ("property_title", "market", "hoa")
    feed_df = frame(
        spark, "feed", [dict(zip(columns, row, strict=True)) for row in rows]
    )
    release = field_config.load_configured_tables(feed_df, targets, warehouse, RUN_TIME)
    assert values(release.table("site"), "property_id", "area", "pool") == [
        ("A", "ab", None)
    ]
    assert sorted_values(release.table("fees"), "id", "fee") == [
        (1, Decimal("7.3")),
        (2, 9),
    ]
    assert sorted_values(release.table("quarantine"), "property_title") == [
        ("B",),
        ("C",),
    ]


@pytest.mark.parametrize(
    "line",
    [
        "../t,row,City,c,text",
        "t,title,City,c,text",
        "t,row,City,zip,text",
        "t,row,City,c,x",
        "t",
    ],
)
def test_invalid_config_error_reports_line_number(line):
    with pytest.raises(LotlineError, match="line 3"):
        field_config.parse_config(
            f"table,grain,header,column,kind\nt,row,Zip,zip,text\n{line}\n"
        )
