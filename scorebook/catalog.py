"""Registry of jobs and queries by name, discovered from their return type annotations."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from scorebook.plans.workspace import JobResult


def _discover_public_functions(
    return_type: type, *packages: str
) -> dict[str, Callable]:
    functions = {}
    for package in map(importlib.import_module, packages):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if (
                    is_public
                    and inspect.signature(function).return_annotation is return_type
                ):
                    functions[name] = function
    return dict(sorted(functions.items()))


JOBS = _discover_public_functions(
    JobResult, "scorebook.plans", "scorebook.streaming", "scorebook.learning"
)
QUERIES = _discover_public_functions(DataFrame, "scorebook.queries")
