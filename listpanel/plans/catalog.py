"""Registry of named queries for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from listpanel.plans import (
    deliveries,
    entities,
    estimates,
    history,
    networks,
    panels,
    quality,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        deliveries,
        history,
        panels,
        quality,
        entities,
        networks,
        streams,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
