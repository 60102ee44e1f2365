"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewatch.plans import (
    cleaning,
    enrichment,
    features,
    ingest,
    models,
    quality,
    scores,
    streams,
    violations,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in pipeline order."""
    return {
        name: member
        for module in (
            ingest,
            cleaning,
            streams,
            quality,
            violations,
            enrichment,
            features,
            models,
            scores,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
