"""Registry of the jobs that run on a dataset folder, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotline.plans.analytics import jobs as analytics
from lotline.plans.feed import jobs as feed
from lotline.plans.loading import steps
from lotline.plans.maintenance import jobs as maintenance
from lotline.plans.models import jobs as models
from lotline.plans.quality import findings
from lotline.plans.quality import jobs as quality
from lotline.plans.reports import extracts
from lotline.plans.reports import jobs as reports
from lotline.streaming import jobs as streaming

DatasetJob = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    feed,
    steps,
    maintenance,
    quality,
    findings,
    reports,
    extracts,
    analytics,
    models,
    streaming,
)


def discover_dataset_jobs() -> dict[str, DatasetJob]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
