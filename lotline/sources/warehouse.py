"""A directory of Parquet tables with atomic multi-table commits.

Parquet has no transactions, and overwriting four tables in place would expose a mix of two loads
to readers. Instead, a job writes to new directories and then publishes a release: a small manifest
listing every table's directories. Readers use the latest release. Nothing is overwritten or
deleted, so a failed job does not affect readers and earlier releases stay readable. A release may
name a Spark catalog database, which each later publish repoints to the new directories.

    <root>/<table>/7-<random name>/*.parquet
    <root>/_releases/0000000007.json
"""

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from lotline.errors import LotlineError, PublishConflictError
from lotline.model.tables import TABLES, Table, Tables
from lotline.operators.reshape import last_per_key, create_local_dataframe
from lotline.session import run_in_parallel
from lotline.sources import files
from lotline.sources.catalog import (
    VIEWS_SOURCE_CONF_KEY,
    CatalogDatabase,
    publish_views,
)
from lotline.sources.scratch import create_scratch_folder
from lotline.sources.subfolders import write_partitioned

# Tiered compaction merges this many directories with equal write counts into one. After n writes,
# a table has about log n directories, and each row has been rewritten about log n times.
MERGE_WIDTH = 8

PART = "part"


@dataclass(frozen=True)
class Layout:
    """A table's storage layout: its directories, oldest first, with the write count of each.

    A table with a `key` supports upserts: for each key, the row that sorts last by the
    `precedence` expressions is current, and is visible if it satisfies the `live` predicate.

    If `partition` is set to a low-cardinality integer expression, each directory is partitioned
    by it and sorted by the key. Lookups then prune partitions that cannot contain a match.
    """

    schema: str
    key: Sequence[str] = ()
    precedence: Sequence[str] = ()
    live: str = "true"
    partition: str | None = None
    folders: Mapping[str, int] = field(default_factory=dict)

    def stored_in(self, folders: Mapping[str, int]) -> "Layout":
        return replace(self, folders=folders)


@dataclass(frozen=True)
class Warehouse:
    """The tables under `root`. Supports one writer at a time and any number of readers."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at `root`, or create an application-scoped one if `root` is omitted."""
        return cls(spark, root or create_scratch_folder(spark, "warehouse"))

    def current(self) -> "Release":
        """Return the latest release. Numbers are contiguous, so a binary search avoids a listing."""

        def is_unpublished(number: int) -> bool:
            return not files.exists(self.spark, self.release_path(number))

        bound = next(2**power for power in count() if is_unpublished(2**power))
        latest = (
            bisect_left(range(bound), True, lo=bound // 2 + 1, key=is_unpublished) - 1
        )
        return self.release(latest) if latest else Release(self, 0, {}, {})

    def release(self, number: int) -> "Release":
        """Load a published release by number. Numbering starts at 1."""
        manifest = json.loads(files.read_text(self.spark, self.release_path(number)))
        layouts = {
            name: Layout(**layout) for name, layout in manifest["tables"].items()
        }
        return Release(
            self, number, layouts, manifest["counters"], manifest.get("catalog")
        )

    def release_path(self, number: int) -> str:
        return f"{self.root}/_releases/{number:010d}.json"

    def draft(self, resume_as: str | None = None) -> "Draft":
        return Draft(self.current(), resume_as)

    def replace(self, tables: Mapping[str, DataFrame]) -> "Release":
        """Replace the given tables in a single release, leaving other tables unchanged."""
        draft = self.draft()
        draft.replace_all(tables)
        return draft.publish()

    def database(self, name: str) -> CatalogDatabase:
        """Return the named catalog database, creating it for this warehouse if it does not exist."""
        return CatalogDatabase.create(self.spark, name, f"{self.root}/_catalog")

    def show_in(self, database: str) -> "Release":
        """Register the four tables and their summary in a catalog database that tracks releases."""
        draft = self.draft()
        if draft.catalog == database:
            return self.current()
        draft.register(self.database(database))
        return draft.publish()

    def obsolete_folders(self, keep: int = 1) -> list[str]:
        """List the data directories not referenced by any of the latest `keep` releases.

        They are safe to delete as long as no job is writing or reading an older release.
        """
        latest = self.current().number
        retained_releases = map(self.release, range(latest, max(latest - keep, 0), -1))
        referenced_folders = {
            tuple(folder.split("/")[:2])
            for release in retained_releases
            for layout in release.layouts.values()
            for folder in layout.folders
        }
        return [
            f"{self.root}/{table}/{name}"
            for table in sorted(self.current().layouts)
            for name in files.list_names(self.spark, f"{self.root}/{table}")
            if (table, name) not in referenced_folders
        ]


@dataclass
class Release:
    """A snapshot of all tables. `counters` are committed atomically with them."""

    warehouse: Warehouse
    number: int
    layouts: dict[str, Layout]
    counters: dict[str, int]
    catalog: str | None = None

    @property
    def tables(self) -> Tables:
        return Tables.of(lambda table: self.table(table.name))

    def table(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally semi-joined with `only`, a DataFrame of key columns."""
        layout = self._layout(name)
        return self._read(layout, list(layout.folders), only).filter(layout.live)

    def hides_rows(self, name: str) -> bool:
        """Return whether a table's files may contain rows superseded by later upserts."""
        layout = self._layout(name)
        return bool(layout.key) and len(layout.folders) > 1

    def location(self, table: Table) -> str:
        """Return the table's directory, or a glob pattern matching exactly its directories."""
        if self.hides_rows(table.name):
            raise LotlineError(f"the folders of {table.name} hold replaced rows too")
        folders = list(self._layout(table.name).folders)
        relative_path = folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}"
        return f"{self.warehouse.root}/{relative_path}"

    def _layout(self, name: str) -> Layout:
        if name not in self.layouts:
            raise LotlineError(f"{self.warehouse.root} has no table {name}")
        return self.layouts[name]

    def _read(
        self, layout: Layout, folders: Sequence[str], only: DataFrame | None = None
    ) -> DataFrame:
        spark = self.warehouse.spark
        root = self.warehouse.root
        paths = [f"{root}/{name}" for name in folders]
        if paths and layout.partition and only is not None:
            partition_values = only.selectExpr(layout.partition).distinct().collect()
            target_partitions = {f"{PART}={value}" for (value,) in partition_values}
            partitions = (
                (path, subdir)
                for path in paths
                for subdir in files.list_names(spark, path)
            )
            paths = [
                f"{path}/{subdir}"
                for path, subdir in partitions
                if subdir in target_partitions
            ]
        if not paths:
            return create_local_dataframe(spark, [], layout.schema)
        df = spark.read.schema(layout.schema).parquet(*paths, recursiveFileLookup=True)
        if only is not None:
            df = df.join(only, only.columns, "left_semi").select(*df.columns)
        if layout.key and len(folders) > 1:
            return last_per_key(
                df, layout.key, [F.expr(expr) for expr in layout.precedence]
            )
        return df


class Draft(Release):
    """An uncommitted release. The writer sees its changes immediately, readers after `publish`."""

    def __init__(self, base: Release, resume_as: str | None = None) -> None:
        layouts = dict(base.layouts)
        counters = dict(base.counters)
        super().__init__(
            base.warehouse, base.number + 1, layouts, counters, base.catalog
        )
        self._base, self._resume_as = base, resume_as

    def register(self, database: CatalogDatabase) -> None:
        """Recreate the four tables and their view in a database that will track future releases."""
        self._fit_for_catalog()
        database.register(self.location)
        self.catalog = database.name

    def recover(self, name: str) -> bool:
        """Reuse a table fully written by an interrupted draft with the same number and `resume_as`."""
        if not self._resume_as:
            return False
        spark = self.warehouse.spark
        root = self.warehouse.root
        for entry in files.list_names(spark, f"{root}/{name}"):
            folder = f"{name}/{entry}"
            matches_draft = folder.startswith(f"{self._folder_prefix(name)}-")
            if matches_draft and files.exists(spark, f"{root}/{folder}/_SUCCESS"):
                schema = _get_schema_ddl(spark.read.parquet(f"{root}/{folder}"))
                self.layouts[name] = Layout(schema, folders={folder: 1})
                return True
        return False

    def declare(self, name: str, layout: Layout) -> None:
        """Set a table's schema and key. An existing table keeps its rows; a new one starts empty."""
        self.layouts[name] = layout.stored_in(self.layouts.get(name, layout).folders)

    def replace(self, name: str, df: DataFrame) -> None:
        self.layouts[name] = Layout(
            _get_schema_ddl(df), folders={self._write(name, df): 1}
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        run_in_parallel(
            self.warehouse.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def replace_apart(
        self, name: str, df: DataFrame, marker_column: str, marked_name: str
    ) -> None:
        """Replace two tables by splitting `df` in a single pass.

        Rows where `marker_column` is null go to `name`, without that column, and the rest go
        to `marked_name`.
        """
        spark = self.warehouse.spark
        root = self.warehouse.root
        parent = self._new_folder(name)
        write_partitioned(
            df.withColumn("marked", isnotnull(marker_column)),
            f"{root}/{parent}",
            "marked",
        )
        for table, flag, table_df in (
            (name, "false", df.drop(marker_column)),
            (marked_name, "true", df),
        ):
            folder = f"{parent}/marked={flag}"
            folders = {folder: 1} if files.exists(spark, f"{root}/{folder}") else {}
            self.layouts[table] = Layout(_get_schema_ddl(table_df), folders=folders)

    def append(self, name: str, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Append rows without rewriting the table; if it has a key, upsert one row per key.

        Returns the rows as read back from storage, including columns outside the table's schema.
        Set `arranged` to skip the shuffle when each task already holds few partition values.
        """
        layout = self._layout(name)
        folder = self._write_as(name, df, layout, arranged)
        self.layouts[name] = self._merged(
            name, layout.stored_in({**layout.folders, folder: 1})
        )
        return self._read(Layout(_get_schema_ddl(df)), [folder])

    def append_all(
        self, tables: Mapping[str, DataFrame], arranged: bool = False
    ) -> None:
        spark = self.warehouse.spark
        run_in_parallel(
            spark, lambda name: self.append(name, tables[name], arranged), tables
        )

    def drop_rows(self, name: str, condition: Column) -> None:
        """Delete rows matching `condition`, rewriting only the directories that contain matches."""
        layout = self._layout(name)
        if layout.key:
            raise LotlineError(
                f"dropping rows of {name} would bring back what they replaced"
            )
        folders = {}
        for folder, write_count in layout.folders.items():
            df = self._read(layout, [folder])
            if df.filter(condition).isEmpty():
                folders[folder] = write_count
            elif not (remaining_df := df.filter(~condition.eqNullSafe(True))).isEmpty():
                folders[self._write_as(name, remaining_df, layout)] = write_count
        self.layouts[name] = layout.stored_in(folders)

    def publish(self) -> Release:
        """Commit the changes, then update the catalog and this session's views."""
        warehouse = self.warehouse
        if self.catalog:
            self._fit_for_catalog()
        tables = {name: asdict(layout) for name, layout in self.layouts.items()}
        manifest = {
            "tables": tables,
            "counters": self.counters,
            "catalog": self.catalog,
        }
        path = warehouse.release_path(self.number)
        try:
            files.create_text_file(
                warehouse.spark, path, json.dumps(manifest, indent=2)
            )
        except FileExistsError as error:
            raise PublishConflictError(f"another job has published {path}") from error

        if self.catalog:
            warehouse.database(self.catalog).repoint(self.location)
        changed = any(
            self.layouts.get(t.name) != self._base.layouts.get(t.name) for t in TABLES
        )
        if (
            changed
            and warehouse.spark.conf.get(VIEWS_SOURCE_CONF_KEY, None) == warehouse.root
        ):
            publish_views(self.tables, warehouse.root)
        layouts = dict(self.layouts)
        counters = dict(self.counters)
        return Release(warehouse, self.number, layouts, counters, self.catalog)

    def _fit_for_catalog(self) -> None:
        """Rewrite tables as needed: catalog entries always need a directory and cannot merge upserts."""
        for name in (table.name for table in TABLES):
            if not (layout := self._layout(name)).folders or self.hides_rows(name):
                self.layouts[name] = layout.stored_in(
                    {self._write(name, self.table(name)): 1}
                )

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        folder = self._new_folder(name)
        df.write.partitionBy(*partition_by).parquet(f"{self.warehouse.root}/{folder}")
        return folder

    def _write_as(
        self, name: str, df: DataFrame, layout: Layout, arranged: bool = False
    ) -> str:
        if not layout.partition:
            return self._write(name, df)
        partitioned_df = df.withColumn(PART, F.expr(layout.partition))
        if not arranged:
            # Rebalance to write few files per partition while splitting skewed ones across tasks.
            partitioned_df = partitioned_df.hint("rebalance", PART)
        return self._write(
            name, partitioned_df.sortWithinPartitions(PART, *layout.key), PART
        )

    def _new_folder(self, name: str) -> str:
        return f"{self._folder_prefix(name)}-{uuid4().hex}"

    def _folder_prefix(self, name: str) -> str:
        prefix = f"{name}/{self.number}"
        return f"{prefix}-{self._resume_as}" if self._resume_as else prefix

    def _merged(self, name: str, layout: Layout) -> Layout:
        """Compact the latest `MERGE_WIDTH` directories for as long as their write counts are equal."""
        folders = dict(layout.folders)
        while len(folders) >= MERGE_WIDTH:
            latest_folders = list(folders)[-MERGE_WIDTH:]
            if folders[latest_folders[0]] > folders[latest_folders[-1]]:
                break
            compacted_folder = self._write_as(
                name, self._read(layout, latest_folders), layout
            )
            folders[compacted_folder] = sum(
                folders.pop(folder) for folder in latest_folders
            )
        return layout.stored_in(folders)


def _get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{column}` {column_type}" for column, column_type in df.dtypes)
