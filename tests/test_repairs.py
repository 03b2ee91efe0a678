"""Tests for orphan relinking, duplicate merging and delivery ingestion on small synthetic data."""

from datetime import date, datetime
from lotline.plans.maintenance import intake, jobs, repairs
from lotline.sources.dataset import RUN_TIME
from tests.support.datasets import frame, sorted_values, tables, values, write_dataset


def make_property_rows(*keys):
    return [{"property_id": key} for key in keys]


def make_delivery(file_name, day, *lines):
    csv_text = "\n".join(["Property_Title,City,List_Price,HOA", *lines])
    return {
        "file_name": file_name,
        "delivered_at": datetime(2024, 3, day, 23),
        "csv_text": csv_text,
    }


def test_only_orphans_with_one_candidate_are_relinked(spark, tmp_path, warehouse):
    data_dir = write_dataset(
        tmp_path,
        properties=make_property_rows("1 Elm St", "2 Oak", "2 OAK", "--"),
        hoa_details=make_property_rows("1 elm st.", "2 Oak"),
        valuations=make_property_rows("2 oak", None, "?", "1ELMST", "1ELMST", "3 Ash"),
    )
    assert sorted_values(jobs.orphan_relink(spark, data_dir, warehouse.root)) == [
        ("hoa_details", 1, "1 elm st.", 1, "relinked", "1 Elm St"),
        ("valuations", 1, "2 oak", 2, "ambiguous", None),
        ("valuations", 2, None, 0, "unmatched", None),
        ("valuations", 3, "?", 0, "unmatched", None),
        ("valuations", 4, "1ELMST", 1, "relinked", "1 Elm St"),
        ("valuations", 5, "1ELMST", 1, "relinked", "1 Elm St"),
        ("valuations", 6, "3 Ash", 0, "unmatched", None),
    ]
    written_rows = sorted_values(
        warehouse.current().table("valuations"), "id", "property_id"
    )
    assert [key for _, key in written_rows] == [
        "2 oak",
        None,
        "?",
        "1 Elm St",
        "1 Elm St",
        "3 Ash",
    ]


def test_transitive_duplicates_merge_into_oldest_record(spark, tmp_path, warehouse):
    properties = [
        {"property_id": "1 Elm", "city": " ", "parking": "", "bedrooms": 2},
        {"property_id": "1 ELM", "address": "1 Elm St", "zip_code": "7", "bedrooms": 3},
        {
            "property_id": "Elm House",
            "address": "1 elm st",
            "zip_code": "7",
            "city": "Aton",
        },
        {"property_id": "2 Oak"},
    ]
    valuations = make_property_rows("Elm House", "1 ELM", "1 Elm", "1 elm", None)
    data_dir = write_dataset(tmp_path, properties=properties, valuations=valuations)
    merged_df = jobs.duplicate_property_merge(spark, data_dir, warehouse.root)
    columns = (
        "id address city parking bedrooms merged_properties valuation_rows".split()
    )
    assert sorted_values(merged_df, *columns) == [
        (1, "1 Elm St", "Aton", "", 2, 2, 3),
        (4, None, None, None, None, 0, 0),
    ]
    key_mappings = sorted_values(warehouse.current().table(repairs.MERGED_KEYS_TABLE))
    assert key_mappings == [("1 ELM", "1 Elm"), ("Elm House", "1 Elm")]
    assert warehouse.current().table("valuations").count() == 5


def test_late_delivery_adds_prices_without_overwriting_newer_attributes(
    spark, warehouse
):
    warehouse.replace(tables(spark).by_name())
    deliveries = [
        make_delivery("new", 5, "A,New,2,"),
        make_delivery("old", 1, "A,Old,1,"),
    ]
    for count in (1, 2):
        deliveries_df = frame(spark, "deliveries", deliveries[:count])
        release = intake.ingest_deliveries(deliveries_df, warehouse, RUN_TIME)
    assert values(release.tables.properties, "city") == [("New",)]
    assert release.tables.valuations.count() == 2
