"""Job discovery for the command-line interface."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Collect, by name, the modules' public functions that require only ``(spark, source)`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "source"] and signature.return_annotation is DataFrame
