"""Discover the library's jobs, queries and tables and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from sirenlake.lake.spec import Quarantine, TableSpec

Query = Callable[..., DataFrame]

PACKAGES = ("plans", "streaming", "serving", "reports", "audits", "analytics", "models")


def _import_modules(package: str) -> list[ModuleType]:
    parent = importlib.import_module(f"sirenlake.{package}")
    submodules = pkgutil.iter_modules(parent.__path__, f"{parent.__name__}.")
    return [importlib.import_module(module.name) for module in submodules]


@cache
def queries_in(package: str) -> dict[str, Query]:
    """Find the package's functions that take `spark` and `data_dir` and return a DataFrame."""
    return {
        name: function
        for module in _import_modules(package)
        for name, function in inspect.getmembers(module, _is_query)
        if function.__module__ == module.__name__
    }


def all_queries() -> dict[str, Query]:
    """Return the jobs and queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in queries_in(package).items()
    }


def all_tables() -> dict[str, TableSpec | Quarantine]:
    """Return the spec of every table a job writes, whether declared in the catalog or by a job."""
    modules = [
        module for package in ("lake", *PACKAGES) for module in _import_modules(package)
    ]
    values = [value for module in modules for value in vars(module).values()]
    nested_values = [
        spec for value in values if isinstance(value, dict) for spec in value.values()
    ]
    specs = [
        spec
        for spec in values + nested_values
        if isinstance(spec, TableSpec | Quarantine)
    ]
    return {spec.name: spec for spec in specs}


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    leading_params = list(signature.parameters)[:2]
    return (
        leading_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
