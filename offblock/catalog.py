"""Registry of the reports and streams that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from offblock.plans import (
    analysis,
    experiments,
    feature_groups,
    ingestion,
    model_quality,
    pilot,
    preparation,
    profiles,
    refresh,
    request_checks,
    runs,
    scoring,
    study,
    training,
)
from offblock.streaming import alerts, flights, requests, weather


def _discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Collect the public functions with the signature ``(spark, data_dir, ...) -> DataFrame``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


REPORTS = _discover_queries(
    ingestion,
    profiles,
    feature_groups,
    preparation,
    refresh,
    analysis,
    request_checks,
    model_quality,
    training,
    experiments,
    runs,
    scoring,
    pilot,
    study,
)
STREAMS = _discover_queries(flights, weather, requests, alerts)
