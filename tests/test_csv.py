"""Tests for reading CSV feeds and deliveries. The malformed files are synthetic."""

import csv
import gzip
import random
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from lotline.errors import FeedError
from lotline.model.feed import USED_COLUMNS
from lotline.plans.feed.jobs import feed_files_scan, feed_files_shape
from lotline.sources.csv_feed import read_feed, write_feed
from lotline.sources.deliveries import read_folder, read_records
from lotline.sources.dialect import BYTE_ORDER_MARK
from lotline.streaming.jobs import stream_feed_load
from tests.support.brute_force import parse_csv, extract_used_cells
from tests.support.datasets import frame, read_rows, sorted_values, values


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def collect_in_source_order(feed, *columns):
    return values(feed.rows.orderBy("source_row"), *columns)


def test_reads_first_existing_path(spark, tmp_path):
    second_path = write(tmp_path / "odd é 100%" / "b.csv", "Property_Title\nB\n")
    third_path = write(tmp_path / "c.csv", "Property_Title\nC\n")
    feed = read_feed(spark, [str(tmp_path / "a.csv"), second_path, third_path])
    assert (feed.path, collect_in_source_order(feed, "property_title")) == (
        second_path,
        [("B",)],
    )


@pytest.mark.parametrize("text", [None, "", "property_title,City\nA,B\n"])
def test_missing_file_or_title_column_raises_feed_error(spark, tmp_path, text):
    if text is not None:
        write(tmp_path / "feed.csv", text)
    with pytest.raises(FeedError):
        read_feed(spark, [str(tmp_path / "feed.csv")])


@pytest.mark.parametrize(
    "header", ['"Zip",Property_Title,"No\ntes"', "Zip,Property_Title,Zip"]
)
def test_maps_fields_by_header_and_preserves_raw_values(spark, tmp_path, header):
    text = f'{BYTE_ORDER_MARK}{header}\n\n007," a, ""b""\r\nc\\",x\n008\n009,long,x,\n'
    feed = read_feed(spark, [write(tmp_path / "feed.csv", text)])
    assert collect_in_source_order(
        feed, "zip", "property_title", "city", "rehab_calculation", "malformed"
    ) == [
        ("007", ' a, "b"\r\nc\\', None, "0", False),
        ("008", None, None, "0", False),
        ("009", "long", None, "0", True),
    ]


def test_read_preserves_row_order_across_splits_and_files(spark, tmp_path, settings):
    settings(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 1}
    )
    parts = {
        "a9.csv": range(0, 30),
        "a10[1].csv": range(30, 900),
        "d.csv": range(950, 1200),
    }
    for name, numbers in {**parts, "c.csv.gz": range(900, 950)}.items():
        content = "".join(f"{line}\n" for line in ["Property_Title", *numbers]).encode()
        (tmp_path / name).write_bytes(
            content if name in parts else gzip.compress(content)
        )
    feed = read_feed(spark, [str(tmp_path)])
    assert collect_in_source_order(feed, "property_title") == [
        (str(n),) for n in range(1200)
    ]
    assert feed.rows.select("source_row").distinct().count() == 1200


def test_write_preserves_row_order_across_output_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lotline.sources.csv_feed.MIN_ROWS_PER_FILE", 50)
    monkeypatch.setattr("lotline.sources.csv_feed.MAX_ROWS_PER_FILE", 20)
    positions = random.Random(0).sample(range(-(10**9), 10**9), 600)
    rows = [
        {"source_row": position, "property_title": str(position)}
        for position in positions
    ]
    write_feed(frame(spark, "feed", rows), str(tmp_path / "csv"))
    feed = read_feed(spark, [str(tmp_path / "csv")])
    assert collect_in_source_order(feed, "property_title") == [
        (str(position),) for position in sorted(positions)
    ]
    assert len(list(tmp_path.glob("csv/*.csv"))) >= 30


def test_large_multiline_csv_is_read_in_parallel(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 3_000,
            "spark.sql.adaptive.enabled": False,
        }
    )
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 32}
    )
    rng = random.Random(0)
    fragments = ["a", ",", '"', "\n", "\r\n", "\n\n", "\r", "\nb,c\n"]
    rows = [
        (str(n), "".join(rng.choices(fragments, k=n % 7)) or None) for n in range(3000)
    ]
    rows[1500] = ("longer than a split", "line\n" * 5000)
    with open(tmp_path / "feed.csv", "w", newline="") as file:
        for row in [("Property_Title", "City"), (), *rows]:
            csv.writer(file, lineterminator=rng.choice(["\n", "\r\n"])).writerow(row)
    feed = read_feed(spark, [str(tmp_path)])
    assert collect_in_source_order(feed, "property_title", "city") == rows
    partition_sizes = values(feed.rows.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes)[0] < len(rows) / 4


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write(tmp_path / "a.csv", "Property_Title,City\nA,Aton\n")
    write(tmp_path / "b.csv", "City,Property_Title\nBeton,B\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        read_feed(spark, [str(tmp_path)]).rows.collect()


@pytest.mark.parametrize("split_bytes", [7, 2**20])
def test_malformed_quoting_does_not_affect_other_lines(
    spark, tmp_path, settings, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    text = 'Property_Title,City\nA,"open\nB,X\n\nC,"two\nlines"\nD,"shut"x\nE,"\n"\nF,"last\nG,Y\n'
    feed = read_feed(spark, [write(tmp_path / "feed.csv", text)])
    rows = collect_in_source_order(feed, "property_title", "city", "malformed")
    assert [title for title, _, malformed in rows if malformed] == ["A", "D", "F"]
    valid_rows = [("B", "X"), ("C", "two\nlines"), ("E", "\n"), ("G", "Y")]
    assert [row[:2] for row in rows if not row[2]] == valid_rows


@pytest.mark.parametrize(
    "ending", ["", 'Z,5"\n'], ids=["never closed", "closed far away"]
)
def test_unclosed_quote_does_not_consume_later_rows(
    spark, tmp_path, settings, monkeypatch, ending
):
    settings({"spark.sql.files.maxPartitionBytes": 1_000})
    monkeypatch.setattr("lotline.sources.csv_records.MAX_RECORD_BYTES", 5_000)
    text = (
        'Property_Title,City\nA,"open\n'
        + "".join(f"{n},X\n" for n in range(2000))
        + ending
    )
    feed = read_feed(spark, [write(tmp_path / "feed.csv", text)])
    expected = [("A", True), *((str(n), False) for n in range(2000))]
    expected += [("Z", False)] if ending else []
    assert collect_in_source_order(feed, "property_title", "malformed") == expected


def test_file_shapes_match_python_csv_reader(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "deliveries"):
        header, records = parse_csv(file["csv_text"])
        long_count = sum(len(record) > len(header) for record in records)
        short_count = sum(len(record) < len(header) for record in records)
        missing_headers = ",".join(
            sorted({column.header for column in USED_COLUMNS} - set(header))
        )
        counts = len(header), len(records), long_count, short_count
        has_title = "Property_Title" in header
        expected.append(
            (file["file_id"], file["file_name"], *counts, missing_headers, has_title)
        )
    assert sorted_values(feed_files_shape(spark, data_dir)) == sorted(expected)


def test_scanned_records_match_python_csv_reader(spark, data_dir, warehouse):
    valid_rows, malformed_keys = [], []
    for file in read_rows(data_dir, "deliveries"):
        header, records = parse_csv(file["csv_text"])
        for record_no, record in enumerate(records, start=1):
            if len(record) > len(header):
                malformed_keys.append((file["file_id"], record_no))
            else:
                valid_rows.append(
                    (
                        file["file_id"],
                        record_no,
                        *extract_used_cells(header, record).values(),
                    )
                )
    assert sorted_values(feed_files_scan(spark, data_dir, warehouse.root)) == sorted(
        valid_rows
    )
    quarantine_df = warehouse.current().table("quarantine")
    assert sorted_values(quarantine_df, "file_id", "record_no") == sorted(
        malformed_keys
    )


def test_long_fields_and_unescaped_quotes_do_not_affect_other_records(spark):
    long_field = 'a""b,\n' * 100_000
    text = f'Property_Title,City\n"{long_field}",X\n5" pipe,Y\n"open,Z'
    file = {"file_name": "f", "delivered_at": datetime(2024, 1, 1), "csv_text": text}
    records_df = read_records(frame(spark, "deliveries", [file]))
    assert values(records_df, "property_title", "city") == [
        (long_field.replace('""', '"'), "X"),
        ('5" pipe', "Y"),
        ('"open', "Z"),
    ]


def test_read_folder_returns_deliveries_in_file_name_order(spark, tmp_path):
    contents = {"a/x y.csv": "Property_Title\né\n", "b.csv": "", "c.csv": "City\n"}
    for name, text in {**contents, "notes.txt": "no feed"}.items():
        write(tmp_path / name, text)
    actual = sorted_values(read_folder(spark, str(tmp_path)), "file_id", "csv_text")
    assert actual == list(enumerate(contents.values(), start=1))
