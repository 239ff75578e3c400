"""Query registry. A query takes a SparkSession and an input directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "landfall.plans.queries",
    "landfall.plans.steps",
    "landfall.reports.queries",
    "landfall.quality.queries",
    "landfall.visitors.queries",
    "landfall.stays.queries",
    "landfall.climate.queries",
    "landfall.home_climate.queries",
    "landfall.networks.queries",
    "landfall.estimates.queries",
    "landfall.learning.queries",
    "landfall.streaming.queries",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
