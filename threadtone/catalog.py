"""Registry of queries by name. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadtone.graphs import queries as graphs
from threadtone.labelling import queries as labelling
from threadtone.learning import queries as learning
from threadtone.plans import queries as plans
from threadtone.reports import queries as reports
from threadtone.sources import queries as sources
from threadtone.streaming import queries as streaming
from threadtone.warehouse import queries as warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        plans,
        sources,
        labelling,
        warehouse,
        reports,
        streaming,
        graphs,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
