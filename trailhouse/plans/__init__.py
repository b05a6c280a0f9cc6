"""End-to-end runs over a directory of input tables, organized in one package per topic.

Every public function of a ``runs`` module takes ``(spark, data_dir)`` and returns a DataFrame.
Runs that write tables use a new workspace directory and return the data read back from it.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Run = Callable[[SparkSession, str], DataFrame]


def get_all_runs() -> dict[str, Run]:
    """Discover the runs in each topic package and return them keyed by name."""
    topics = (topic.name for topic in pkgutil.iter_modules(__path__) if topic.ispkg)
    modules = (importlib.import_module(f"{__name__}.{topic}.runs") for topic in topics)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
