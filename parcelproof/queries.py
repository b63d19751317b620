"""Registry of all queries over the input tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from parcelproof.audit import queries as audit
from parcelproof.models import queries as models
from parcelproof.plans import queries as plans
from parcelproof.quality import queries as quality
from parcelproof.reports import queries as reports


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the modules, keyed by name in definition order."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


# Each query takes a SparkSession, a source (a folder or opened inputs) and optional settings.
QUERIES = discover_queries(audit, plans, quality, reports, models)
