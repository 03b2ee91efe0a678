"""Access to a corpus folder containing documents, web pages, labels and a benchmark."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotline.errors import LotlineError

TOKENIZER_ENV_VAR = "TOKENIZER_DIR"
BYTE_BPE = "byte_bpe_50k.json"
SENTENCE_PIECES = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Corpus:
    """Read-only access to the tables stored at `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Documents with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._read("documents")

    @property
    def pages(self) -> DataFrame:
        """Web pages with columns `page_id`, `url` and `html`."""
        return self._read("pages")

    @property
    def labels(self) -> DataFrame:
        """`quality` and `toxic` labels (0 or 1) by `doc_id`, for a subset of documents."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items (`item_id`, `text`) that must be excluded from training data."""
        return self._read("benchmark")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_ENV_VAR)
    if not tokenizer_dir:
        raise LotlineError(
            f"name the folder that has {filename}, or set {TOKENIZER_ENV_VAR}"
        )
    return os.path.join(tokenizer_dir, filename)
