"""Discover the built-in queries: functions that run on a directory of feed tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickfold import jobs, models, plans, streaming

Query = Callable[..., DataFrame]


def find_queries() -> dict[str, Query]:
    """Find all public functions that require only ``(spark, data_dir)`` and return a DataFrame."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (jobs, streaming, plans, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_query(function)
    }


def writes_output(query: Query) -> bool:
    """Return whether a query writes tables, as indicated by an ``out_dir`` parameter."""
    return "out_dir" in inspect.signature(query).parameters


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
