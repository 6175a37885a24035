"""Job registry used by the CLI and schedulers to look up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfprice.plans import (
    daily_runs,
    dataset,
    extraction,
    history,
    indicators,
    listings,
    market,
    models,
    streams,
)

_MODULES = (
    dataset,
    daily_runs,
    extraction,
    listings,
    indicators,
    history,
    market,
    models,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's functions whose signatures start with ``spark, data_dir``, by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
