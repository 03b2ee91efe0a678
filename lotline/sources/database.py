"""JDBC source and sink for the four tables in a relational database.

Executors read and write the data over a bounded number of connections. The driver's connection
only runs statements that transfer no table rows.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from lotline.errors import LotlineError
from lotline.model.tables import (
    CHILD_TABLES,
    PROPERTY_KEY,
    PROPERTIES,
    TABLES,
    Field,
    Table,
    Tables,
)
from lotline.operators.ranges import Ranges
from lotline.session import run_in_parallel
from lotline.sources.scratch import materialize

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.lotline.jdbc"
INSERT_ATTEMPTS = 3


@dataclass(frozen=True)
class Dialect:
    """Database-specific DDL syntax and types, chosen so that text keys compare exactly."""

    quote_mark: str
    timestamp: str
    text: Callable[[Field, bool], str]
    ignores_trailing_spaces: bool = False

    def quote(self, name: str) -> str:
        return f"{self.quote_mark}{name}{self.quote_mark}"

    def create_table(self, table: Table, constrained: bool = True) -> str:
        """Return the table's DDL; `constrained` adds lengths and primary, unique and foreign keys."""
        definitions = [self._column(column, constrained) for column in table.fields]
        if constrained:
            definitions += self._keys(table)
        return f"CREATE TABLE {table.name} ({', '.join(definitions)})"

    def _column(self, column: Field, constrained: bool) -> str:
        type_overrides = {
            "string": self.text(column, constrained),
            "timestamp_ntz": self.timestamp,
        }
        definition = f"{self.quote(column.name)} {type_overrides.get(column.type, column.type.upper())}"
        if constrained and column.required:
            return f"{definition} NOT NULL"
        return (
            definition
            if column.default is None
            else f"{definition} DEFAULT {column.default}"
        )

    def _keys(self, table: Table) -> Iterator[str]:
        key = self.quote(PROPERTY_KEY)
        if self.ignores_trailing_spaces:
            # Add the length to the key so 'Elm St' and 'Elm St ' stay distinct despite space padding.
            yield f"key_length INT NOT NULL GENERATED ALWAYS AS (LENGTH({key}))"
            key = f"{key}, key_length"
        yield f"PRIMARY KEY ({self.quote('id')})"
        if table is PROPERTIES:
            yield f"UNIQUE ({key})"
        else:
            yield f"FOREIGN KEY ({key}) REFERENCES {PROPERTIES.name} ({key}) ON DELETE CASCADE"


def _derby_text_type(column: Field, constrained: bool) -> str:
    # Spark binds null strings as CLOB on Derby, and Derby counts a code point as up to two code units.
    return (
        f"VARCHAR({2 * column.max_length})"
        if constrained and column.name == PROPERTY_KEY
        else "CLOB"
    )


def _mysql_text_type(column: Field, constrained: bool) -> str:
    sql_type = (
        f"VARCHAR({column.max_length})"
        if constrained and column.max_length
        else "LONGTEXT"
    )
    return f"{sql_type} CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin"


def _postgresql_text_type(column: Field, constrained: bool) -> str:
    return (
        f"VARCHAR({column.max_length})" if constrained and column.max_length else "TEXT"
    )


DIALECTS = {
    "derby": Dialect('"', "TIMESTAMP", _derby_text_type, ignores_trailing_spaces=True),
    "mysql": Dialect("`", "DATETIME(6)", _mysql_text_type),
    "postgresql": Dialect('"', "TIMESTAMP", _postgresql_text_type),
}


@dataclass(frozen=True)
class Database:
    """A JDBC database. At most `connections` tasks read or write each table at a time."""

    spark: SparkSession
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    batch_size: int = 5_000

    @property
    def dialect(self) -> Dialect:
        subprotocol = self.url.removeprefix("jdbc:").partition(":")[0]
        if subprotocol not in DIALECTS:
            raise LotlineError(f"JDBC databases must be one of {', '.join(DIALECTS)}")
        return DIALECTS[subprotocol]

    def execute(self, *statements: str) -> None:
        """Run statements in order, each in its own transaction."""
        with self._statement() as statement:
            for sql in statements:
                statement.execute(sql)

    def replace(self, tables: Tables, constrained: bool = True) -> None:
        """Create missing tables, delete all rows (children first), and reload (parent first)."""
        missing_tables = [table for table in TABLES if not self._exists(table)]
        self.execute(
            *(self.dialect.create_table(table, constrained) for table in missing_tables)
        )
        self.execute(*(f"DELETE FROM {table.name}" for table in reversed(TABLES)))
        self.insert(PROPERTIES, tables.properties)
        child_dfs = tables.children()
        run_in_parallel(
            self.spark,
            lambda table: self.insert(table, child_dfs[table.name]),
            CHILD_TABLES,
        )

    def insert(self, table: Table, df: DataFrame) -> None:
        """Insert rows in batches, one transaction per task.

        If an executor is lost just after its task commits, the task retry violates the primary
        key. On failure, anti-join against the ids already inserted and retry the missing rows.
        """
        pending_df = df
        for _ in range(INSERT_ATTEMPTS - 1):
            try:
                return self._append(table, pending_df)
            except Py4JJavaError:
                log.warning(
                    "inserting into %s failed; sending the missing rows", table.name
                )
                pending_df = materialize(df.join(self._ids(table), "id", "left_anti"))
        return self._append(table, pending_df)

    def read(self, table: Table) -> DataFrame:
        """Read every row once, partitioned into id ranges that stay balanced despite id gaps."""
        (id_ranges,) = Ranges.measure(
            self._ids(table), "id", row_count=self.count(table)
        )
        splits = range(1, self.connections) if id_ranges.cuts else ()
        bounds = dict.fromkeys(
            id_ranges.cuts[len(id_ranges.cuts) * i // self.connections] for i in splits
        )
        id_column = self.dialect.quote("id")
        lower = ["1 = 1", *(f"{id_column} >= {bound}" for bound in bounds)]
        upper = [*(f"{id_column} < {bound}" for bound in bounds), "1 = 1"]
        predicates = [
            f"{low} AND {high}" for low, high in zip(lower, upper, strict=True)
        ]
        predicates[0] += f" OR {id_column} IS NULL"
        df = self._reader().jdbc(self.url, table.name, predicates=predicates)
        return df.select(
            *(col(column.name).cast(column.type) for column in table.fields)
        )

    def read_tables(self) -> Tables:
        return Tables(*run_in_parallel(self.spark, self.read, TABLES))

    def count(self, table: Table) -> int:
        """Return the table's row count, computed in the database."""
        (row_count,) = self._totals(table, "COUNT(*)")
        return row_count

    def _append(self, table: Table, df: DataFrame) -> None:
        options = {"batchsize": self.batch_size, "numPartitions": self.connections}
        df.write.options(**self._credentials, **options).jdbc(
            self.url, table.name, "append"
        )

    def _ids(self, table: Table) -> DataFrame:
        """Read only the id column, partitioned into equal-width ranges."""
        id_column = self.dialect.quote("id")
        min_id, max_id = self._totals(table, f"MIN({id_column})", f"MAX({id_column})")
        df = self._reader().jdbc(
            self.url, table.name, "id", min_id, max_id, self.connections
        )
        return df.select(col("id").cast("bigint"))

    def _totals(self, table: Table, *aggregates: str) -> list[int]:
        with self._statement() as statement:
            result = statement.executeQuery(
                f"SELECT {', '.join(aggregates)} FROM {table.name}"
            )
            result.next()
            return [result.getLong(i + 1) for i in range(len(aggregates))]

    def _exists(self, table: Table) -> bool:
        with self._statement() as statement:
            try:
                return statement.execute(f"SELECT 1 FROM {table.name} WHERE 1 = 0")
            except Py4JJavaError:
                return False

    @property
    def _credentials(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {name: value for name, value in credentials.items() if value is not None}

    def _reader(self) -> DataFrameReader:
        options = {"fetchsize": self.batch_size, "preferTimestampNTZ": True}
        return self.spark.read.options(**self._credentials, **options)

    @contextmanager
    def _statement(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._credentials.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database set by `spark.lotline.jdbc.url`, `.user` and `.password`, if any."""
    url, user, password = (
        spark.conf.get(f"{SETTING_PREFIX}.{name}", None)
        for name in ("url", "user", "password")
    )
    return Database(spark, url, user, password) if url else None


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database and drop it on exit.

    It runs in-process and opens no port. Other processes cannot reach it, so it requires local mode.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise LotlineError(
            f"executors cannot see an embedded database; set {SETTING_PREFIX}.url"
        )
    # Without this, Derby leaves a log file in the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:lotline_{uuid4().hex}"
    Database(spark, f"{url};create=true").execute()
    try:
        yield Database(spark, url)
    finally:
        # Derby reports a successful drop as an error.
        with suppress(Py4JJavaError):
            Database(spark, f"{url};drop=true").execute()
