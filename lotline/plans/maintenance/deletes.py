"""Cascading deletes of properties and their child rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lotline.model.tables import PROPERTY_KEY, Tables
from lotline.operators.reshape import union_with_labels
from lotline.operators.skew import hint_hash_join, lookup_join
from lotline.session import run_in_parallel
from lotline.sources.scratch import materialize
from lotline.sources.warehouse import Draft


def cascade_delete(tables: Tables, deletes_df: DataFrame, draft: Draft) -> DataFrame:
    """Publish the four tables without the properties in `deletes_df`; return the deleted rows' keys.

    Keys that match no property are ignored, leaving orphans for the foreign key check to detect.
    Deleted rows are archived in `<table>_deleted` until the next delete.
    """
    matched_df = tables.properties.join(
        deletes_df.select(PROPERTY_KEY).distinct(), PROPERTY_KEY, "left_semi"
    )
    delete_flags = hint_hash_join(
        materialize(matched_df.select(PROPERTY_KEY, lit(True).alias("deleted")))
    )
    tables_by_name = tables.by_name()

    def delete_from_table(name: str) -> DataFrame:
        df = tables_by_name[name]
        archive_table = f"{name}_deleted"
        flagged_df = lookup_join(df, delete_flags, [PROPERTY_KEY], "left").select(
            *df.columns, "deleted"
        )
        draft.replace_apart(name, flagged_df, "deleted", archive_table)
        return draft.table(archive_table).select("id", PROPERTY_KEY)

    deleted_keys = run_in_parallel(
        draft.warehouse.spark, delete_from_table, tables_by_name
    )
    draft.publish()
    return union_with_labels(
        dict(zip(tables_by_name, deleted_keys, strict=True)), "table_name"
    )
