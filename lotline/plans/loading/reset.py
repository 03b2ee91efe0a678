"""Reset the database to four empty tables."""

import hashlib

from lotline.model.tables import TABLES
from lotline.operators.reshape import create_local_dataframe
from lotline.sources.catalog import CatalogDatabase
from lotline.sources.warehouse import Release, Warehouse


def reset_database(warehouse: Warehouse, database: CatalogDatabase) -> Release:
    """Publish four empty, typed tables, and recreate their catalog entries and the summary view.

    The view references tables by name and every later release updates their locations, so it
    reflects subsequent loads, appends and deletes.
    """
    draft = warehouse.draft()
    draft.replace_all(
        {
            table.name: create_local_dataframe(warehouse.spark, [], table.schema)
            for table in TABLES
        }
    )
    draft.register(database)
    return draft.publish()


def resolve_database(warehouse: Warehouse, name: str | None = None) -> CatalogDatabase:
    """Resolve the database from `name`, the current release or the warehouse root, in that order."""
    default_name = f"lotline_{hashlib.sha256(warehouse.root.encode()).hexdigest()[:12]}"
    return warehouse.database(name or warehouse.current().catalog or default_name)
