"""Encode property attributes as bounded, non-null numeric features."""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trim, when, zeroifnull

from lotline.functions.text import lower_ascii

# Values outside these ranges are assumed to be data entry errors and treated as missing.
PLAUSIBLE_RANGES = {
    "year_built": (1801, 2100),
    "bedrooms": (0, 30),
    "bathrooms": (0, 30),
    "sqft_total": (100, 30_000),
    "sqft_basement": (0, 30_000),
}

CATEGORY_HASH_BUCKETS = 128


def plausible(attribute: str) -> Column:
    """Return the attribute as a double, or null if it is outside its plausible range."""
    value = F.col(attribute)
    return when(value.between(*PLAUSIBLE_RANGES[attribute]), value.cast("double"))


def normalize_category(attribute: str) -> Column:
    """Trim and lowercase a categorical attribute, replacing null with an empty string."""
    return coalesce(lower_ascii(trim(attribute)), lit(""))


def with_features(
    df: DataFrame, numeric_cols: list[Column], categorical_cols: list[str]
) -> DataFrame:
    """Add the `features` vector column.

    Numeric nulls are imputed with 0 and flagged by a per-column missing indicator. Categorical
    columns use feature hashing, which needs no vocabulary and handles unseen values.
    """
    imputed = [
        expr
        for col in numeric_cols
        for expr in (zeroifnull(col), col.isNull().cast("double"))
    ]
    numeric = {f"_number_{index}": expr for index, expr in enumerate(imputed)}
    categorical = {
        f"_category_{name}": normalize_category(name) for name in categorical_cols
    }
    hasher = FeatureHasher(
        inputCols=list(categorical),
        outputCol="_hashed",
        numFeatures=CATEGORY_HASH_BUCKETS,
    )
    assembler = VectorAssembler(inputCols=[*numeric, "_hashed"], outputCol="features")
    assembled = assembler.transform(
        hasher.transform(df.withColumns({**numeric, **categorical}))
    )
    return assembled.select(*df.columns, "features")
