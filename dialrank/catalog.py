"""Catalog of named queries, built from the public functions of each ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from dialrank.allocation import queries as allocation
from dialrank.estimates import queries as estimates
from dialrank.kpi import queries as kpi
from dialrank.plans import queries as plans
from dialrank.ranking import queries as ranking
from dialrank.reports import queries as reports


def get_public_functions(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module``, excluding imported ones."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a SparkSession and the input table directory."""
    modules = (plans, ranking, kpi, reports, allocation, estimates)
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }
