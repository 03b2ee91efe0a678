"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotline.operators.reshape import create_local_dataframe

Document = tuple[int | None, str | None]

TABLE_SCHEMAS = {
    "documents": "doc_id:int64 text:string lang:string source:string n_chars:int64",
    "labels": "doc_id:int64 quality:int32 toxic:int32",
    "benchmark": "item_id:int64 text:string",
    "pages": "page_id:int64 url:string html:string",
}

SYLLABLES = "ba de fi go hu ja ke li mo nu pä ré sı to vu".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text. Different seeds are unlikely to share a word 5-gram."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(num_words))


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  Words ",
    "a\n\n b\r\n\r\nc\x00d\x1ce \u00a0 f\u2003\u2003g\x85 h\u3000",
    "it's  they'RE 'll 12,345.6 !!! İ ΟΔΟΣ 日本語のテキスト 👩‍👩‍👧 e\u0301 \ufffd",
    "before\n\n<|endoftext|> <|endoftext|>after  <|endoftext",
    "same line\nsame line\n \n \nsame line\r\n# $ % & | < > *\nsame line",
    "a" * 3000,
    "ab " * 700,
    generate_text(0, 12_000),
)

# Each edge-case text twice, then a duplicate row, a duplicate id, null ids and extreme ids.
EDGE_CASE_DOCUMENTS: tuple[Document, ...] = (
    *enumerate(EDGE_CASE_TEXTS * 2),
    *[(50, generate_text(1, 80))] * 2,
    (50, generate_text(2, 80)),
    (None, generate_text(2, 80)),
    (None, generate_text(3, 80)),
    (None, None),
    (-(2**63), generate_text(4, 80)),
    (2**62, generate_text(4, 80).upper()),
)


def documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns plus one whose name needs quoting, each filled with its own name."""
    return df.select("*", *(lit(name).alias(name) for name in (*names, "odd. name")))


def write_corpus(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables as Parquet, padding short rows with nulls."""
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema([tuple(column.split(":")) for column in columns.split()])
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
