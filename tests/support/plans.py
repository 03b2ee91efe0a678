"""Looking at physical plans."""

import contextlib
import io
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame

# All threads share one standard output.
STDOUT_LOCK = Lock()


class CapturedWrite(NamedTuple):
    """Where rows went, by what plan, and how many files a task could fill without a sort."""

    path: str
    plan: str
    open_files: int


def get_query_plan(rows: DataFrame) -> str:
    with STDOUT_LOCK, contextlib.redirect_stdout(io.StringIO()) as printed:
        rows.explain("formatted")
    return printed.getvalue()
