"""Entity resolution and address standardization for properties."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    isnotnull,
    lit,
    regexp_substr,
    trim,
    upper,
    when,
)

from lotline.functions.addresses import (
    ADDRESS_PARTS,
    format_address_part,
    split_address,
    normalize_address,
)
from lotline.functions.text import has_text, plain_form
from lotline.model.feed import SOURCE_ROW_COLUMN, TEXT_COLUMNS, TITLE
from lotline.model.tables import PROPERTY_KEY
from lotline.operators.components import connected_components
from lotline.operators.reshape import union_with_labels
from lotline.operators.skew import lookup_join
from lotline.plans.feed.cleaning import clean_feed
from lotline.sources.scratch import materialize


def cluster_duplicate_properties(properties: DataFrame) -> DataFrame:
    """Cluster transitively matching properties, using each cluster's oldest as the canonical record.

    Two properties match if their titles have the same letters and digits, or if their
    addresses do and their zips are equal. Each is linked only to the oldest property with the
    same signature, so n matching properties produce n - 1 edges.
    """
    zip_code = when(has_text(col("zip_code")), col("zip_code"))
    # Normalized text has no spaces, so title and address signatures cannot collide.
    address_signature = concat(plain_form(col("address")), lit(" "), zip_code)
    signature_array = array(plain_form(col(PROPERTY_KEY)), address_signature)
    signatures = materialize(
        properties.select("id", explode(signature_array).alias("signature")).dropna()
    )
    duplicate_signatures = (
        signatures.groupBy("signature")
        .agg(F.min("id").alias("oldest"), count("*").alias("count"))
        .filter("count > 1")
    )
    row_count = signatures.count()
    edges = lookup_join(
        signatures, duplicate_signatures, ["signature"], row_count=row_count
    )
    duplicates = connected_components(edges, "id", "oldest").toDF("id", "cluster_id")

    canonical = properties.select(
        col("id").alias("cluster_id"), col(PROPERTY_KEY).alias("canonical")
    )
    clusters = duplicates.groupBy("cluster_id").agg((count("*") + 1).alias("size"))
    clusters = materialize(clusters.join(canonical, "cluster_id"))
    members = lookup_join(
        duplicates, clusters, ["cluster_id"], row_count=row_count
    ).unionByName(clusters.withColumn("id", col("cluster_id")))
    return properties.join(members, "id", "left").select(
        PROPERTY_KEY,
        coalesce("cluster_id", "id").alias("cluster_id"),
        coalesce("canonical", PROPERTY_KEY).alias("canonical_property_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def build_standardized_addresses(feed: DataFrame, properties: DataFrame) -> DataFrame:
    """Standardize the address of every feed row with a title and every stored property.

    `origin` is 'feed' or 'stored', and `row_id` is the corresponding `source_row` or `id`.
    """
    columns = ("row_id", "title", "address", "city", "state", "zip")
    incoming = clean_feed(feed, [TITLE, *TEXT_COLUMNS]).select(
        SOURCE_ROW_COLUMN, TITLE.name, *columns[2:]
    )
    stored = properties.select(
        "id", PROPERTY_KEY, "address", "city", "state", "zip_code"
    )
    sources = {"feed": incoming.toDF(*columns), "stored": stored.toDF(*columns)}
    return standardize_addresses(union_with_labels(sources, "origin"))


def standardize_addresses(df: DataFrame) -> DataFrame:
    """Replace `address`, `city`, `state` and `zip` with standardized address parts and a key.

    House number, street and unit are parsed from `title`, or from `address` if the title has no
    house number. City, state and zip come from the same source, falling back to `address` and
    then to their own columns. `address_key` is null unless the row has a house number, a street,
    and a zip or city.
    """
    # Parsing is expensive, so only parse the address when the title is missing a required part.
    required_parts = [
        get("_title", ADDRESS_PARTS.index(name))
        for name in ADDRESS_PARTS
        if name != "unit"
    ]
    has_missing_part = array_contains(array(*required_parts), "")
    parsed = df.withColumn("_title", split_address(col("title"))).withColumn(
        "_address",
        when(~has_missing_part, None).otherwise(split_address(col("address"))),
    )
    title_is_address = get("_title", 0) != ""
    prioritized = parsed.withColumns(
        {
            "_first": when(title_is_address, col("_title")).otherwise(col("_address")),
            "_second": when(title_is_address, col("_address")),
        }
    )

    def extract_part(column: str, name: str) -> Column:
        return format_address_part(get(column, ADDRESS_PARTS.index(name)))

    fallbacks = {
        "city": format_address_part(normalize_address(col("city"))),
        "state": regexp_substr(upper(trim("state")), lit(r"\A[A-Z]{2}\z")),
        "zip": regexp_substr(trim("zip"), lit(r"\A\d{5}(?!\d)")),
    }
    parts = {name: extract_part("_first", name) for name in ADDRESS_PARTS}
    parts.update(
        {
            name: coalesce(parts[name], extract_part("_second", name), fallbacks[name])
            for name in fallbacks
        }
    )
    locality = coalesce("zip", when(isnotnull("city"), concat_ws(" ", "city", "state")))
    sep = lit("|")
    key = concat(
        "house_number", sep, "street", sep, coalesce("unit", lit("")), sep, locality
    )
    passthrough_columns = df.drop("address", *ADDRESS_PARTS).columns
    return prioritized.withColumns(parts).select(
        *passthrough_columns, *ADDRESS_PARTS, key.alias("address_key")
    )
