"""Registry of built-in jobs by name, with a lookup for their expected-result SQL."""

import importlib
import importlib.util
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from ledgerflow.plans import (
    accounts,
    billing,
    conversions,
    deliveries,
    models,
    profiles,
    quality,
    rate_audits,
    rates,
    service,
    streams,
    upkeep,
)

JOB_MODULES = (
    upkeep,
    rates,
    rate_audits,
    conversions,
    service,
    deliveries,
    quality,
    billing,
    accounts,
    profiles,
    models,
    streams,
)


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}


def get_expected_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return DuckDB SQL for a job's result with default arguments, or None if none is defined."""
    sql_module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(importlib.import_module(sql_module_name), job.__name__.upper(), None)
