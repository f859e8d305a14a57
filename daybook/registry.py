"""Registry of built-in queries. Each query is a function of ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook.audits import queries as audits
from daybook.models import queries as models
from daybook.plans import queries as plans
from daybook.reports import queries as reports
from daybook.staging import queries as staging
from daybook.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    return {
        name: member
        for module in (plans, staging, audits, reports, streaming, models)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
