"""Every ready-made query by name. Each takes a session and a folder of staged inputs."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from starmart.ml import queries as ml
from starmart.plans import queries as plans
from starmart.quality import queries as quality
from starmart.reports import queries as reports
from starmart.streaming import queries as streaming
from starmart.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = {
    name: query
    for module in (warehouse, quality, plans, reports, ml, streaming)
    for name, query in _discover_queries(module).items()
}
