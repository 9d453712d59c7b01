"""Plan discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landfall import plans

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return all public functions in this package that take ``(spark, data_dir)``, keyed by name."""
    plans_by_name = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            if not name.startswith("_") and _is_plan(member):
                plans_by_name[name] = member
    return plans_by_name


def _is_plan(member: object) -> bool:
    parameters = (
        inspect.signature(member).parameters if inspect.isfunction(member) else {}
    )
    return list(parameters) == ["spark", "data_dir"]
