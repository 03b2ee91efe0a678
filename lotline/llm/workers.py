"""Run this package's text functions in Spark's Python workers, in batches of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Hashable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from lotline.llm.texts import Texts, changes, sizes_to_offsets
from lotline.sources import files
from lotline.sources.scratch import create_scratch_folder

SLICE_BYTES = 4 << 20

TextFunction = Callable[[Texts], pa.Array]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


class LazyTextFunction(NamedTuple):
    """A text function built on the worker to avoid serializing its large lookup tables."""

    build: Callable[..., TextFunction]
    arguments: tuple[Hashable, ...]

    def __call__(self, texts: Texts) -> pa.Array:
        return _build_cached(self)(texts)


def ship_library(spark: SparkSession) -> None:
    """Ship the library to executors so they can import it even if it is not installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).resolve().parents[1]
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-workers.zip"
        files.create_file(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(files.get_qualified_uri(spark, path))
        _shipped_contexts.add(spark.sparkContext)


def apply_text_udf(
    text: Column, result_type: str, func: TextFunction, once: bool = False
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, treating null text as empty.

    `once` marks the UDF nondeterministic so Spark does not re-evaluate it in pushed-down filters.
    """
    ship_library(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if isinstance(func, LazyTextFunction):
            resolved_func = _build_cached(func)
        else:
            resolved_func = func
            _build_cached.cache_clear()
        for batch in batches:
            for row_slice in even_slices(batch, SLICE_BYTES):
                yield resolved_func(Texts.of(batch[row_slice]))
        pa.default_memory_pool().release_unused()

    udf = arrow_udf(process_batches, result_type)
    return (udf.asNondeterministic() if once else udf)(text.cast("binary"))


def cached_per_worker(
    factory: Callable[..., TextFunction], *args: Hashable
) -> TextFunction:
    """Build `factory(*args)` lazily, caching it until the worker runs another text function."""
    return LazyTextFunction(factory, args)


def even_slices(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Split at row boundaries into similarly sized slices of at most `target_bytes` plus one text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    bytes_per_slice = offsets[-1] // (offsets[-1] // target_bytes + 1) + 1
    boundaries = np.flatnonzero(changes(offsets[:-1] // bytes_per_slice))[1:].tolist()
    return [slice(start, end) for start, end in pairwise([0, *boundaries, len(texts)])]


@lru_cache(maxsize=1)
def _build_cached(recipe: LazyTextFunction) -> TextFunction:
    return recipe.build(*recipe.arguments)
