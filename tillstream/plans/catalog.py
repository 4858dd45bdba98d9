"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import (
    archiving,
    estimates,
    ingestion,
    live,
    menu,
    monitoring,
    predictions,
    quality,
    recovery,
    sales,
    tills,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans(*modules: ModuleType) -> dict[str, Plan]:
    """Return the public functions defined in `modules`, keyed by name. Imported functions are excluded."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_plans() -> dict[str, Plan]:
    return discover_plans(
        tills,
        ingestion,
        archiving,
        live,
        monitoring,
        recovery,
        quality,
        sales,
        menu,
        estimates,
        predictions,
    )
