"""Tests for JDBC loads and extracts against an embedded database."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from lotline.errors import LotlineError
from lotline.model.tables import HOA_DETAILS, PROPERTIES
from lotline.sources.database import DIALECTS, Database, embedded_database
from tests.support.datasets import frame, sorted_values, tables, values

NEAR_DUPLICATE_TITLES = ["Cafe", "Cafe ", "cafe", "Café", "\U0001f3e1" * 255]


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_database_enforces_key_constraints(spark, database):
    parent_rows = [{"property_id": "A"}]
    database.replace(tables(spark, properties=parent_rows, hoa_details=parent_rows))
    invalid_rows = {
        "properties": ["1, 'B'", "2, 'A'", "3, NULL"],
        "hoa_details": ["2, 'A '", "3, 'B'"],
    }
    for table, rows in invalid_rows.items():
        for row in rows:
            with pytest.raises(Py4JJavaError, match="IntegrityConstraintViolation"):
                database.execute(
                    f'INSERT INTO {table} ("id", "property_id") VALUES ({row})'
                )
    database.execute("DELETE FROM properties")
    assert database.count(HOA_DETAILS) == 0


def test_insert_recovers_from_partial_write(spark, database):
    rows = [{"property_id": str(number)} for number in range(40)]
    database.replace(tables(spark, properties=rows[:15]))
    database.insert(PROPERTIES, frame(spark, "properties", rows))
    assert sorted_values(database.read(PROPERTIES), "id") == list(zip(range(1, 41)))


def test_read_partitions_are_balanced_despite_large_id_gaps(spark, database):
    ids = [-(2**63), *range(400), 2**63 - 1]
    database.replace(
        tables(spark, properties=[{"id": id, "property_id": str(id)} for id in ids])
    )
    df = replace(database, connections=4).read(PROPERTIES)
    sizes = [size for _, size in values(df.groupBy(spark_partition_id()).count())]
    assert sum(sizes) == len(ids) and len(sizes) == 4 and max(sizes) < 130


def test_mysql_and_postgresql_ddl_uses_exact_match_text_keys():
    assert (
        "`property_id` VARCHAR(255) CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin NOT NULL"
        in (DIALECTS["mysql"].create_table(PROPERTIES))
    )
    assert 'REFERENCES properties ("property_id") ON DELETE CASCADE' in (
        DIALECTS["postgresql"].create_table(HOA_DETAILS)
    )


def test_password_is_omitted_from_repr_and_errors(spark):
    # These are dummy credentials.
    unsupported_db = Database(
        spark, "jdbc:other:db?password=not-a-secret", "nobody", "not-a-secret"
    )
    with pytest.raises(LotlineError) as exc_info:
        unsupported_db.dialect.quote("id")
    assert "not-a-secret" not in f"{unsupported_db} {exc_info.value}"
