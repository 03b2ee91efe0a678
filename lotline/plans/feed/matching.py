"""Fuzzy matching to detect misspelled titles before an upsert inserts them as duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_substr

from lotline.functions.text import lower_ascii
from lotline.model.feed import SOURCE_ROW_COLUMN
from lotline.model.tables import PROPERTY_KEY
from lotline.operators.skew import lookup_join
from lotline.operators.spelling import find_closest_matches
from lotline.plans.feed.records import first_records, build_loadable_records
from lotline.sources.scratch import materialize


def match_titles(
    feed: DataFrame, properties: DataFrame, max_distance: int = 5
) -> DataFrame:
    """Match each new title to the closest existing title within `max_distance` edits.

    Candidates must have the same zip code and house number, and ASCII case is ignored. Ties in
    edit distance go to the oldest property.
    """
    titles = first_records(build_loadable_records(feed), ["zip_code"])
    new_titles = titles.join(properties, PROPERTY_KEY, "left_anti").withColumnRenamed(
        SOURCE_ROW_COLUMN, "id"
    )
    keyed_titles = materialize(_with_blocking_key(new_titles))
    matches = materialize(
        find_closest_matches(
            keyed_titles.drop(PROPERTY_KEY),
            _with_blocking_key(properties).drop(PROPERTY_KEY),
            max_distance,
        )
    )
    existing_titles = properties.select(col("id").alias("match_id"), PROPERTY_KEY)
    return (
        lookup_join(matches, existing_titles, ["match_id"])
        .join(
            keyed_titles.select("id", col(PROPERTY_KEY).alias("property_title")), "id"
        )
        .select("property_title", PROPERTY_KEY, "distance")
    )


def _with_blocking_key(titles: DataFrame) -> DataFrame:
    """Add a blocking key of house number and zip code, dropping rows that lack either.

    The house number is the first sequence of digits in the title.
    """
    house_number = regexp_substr(PROPERTY_KEY, lit("[0-9]+"))
    blocking_key = concat(house_number, lit(" "), "zip_code").alias("block")
    keyed_titles = titles.select(
        "id", PROPERTY_KEY, blocking_key, lower_ascii(col(PROPERTY_KEY)).alias("text")
    )
    return keyed_titles.filter("block IS NOT NULL")
