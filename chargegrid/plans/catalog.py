"""Registry of named queries, used by the CLI and other callers that select a query at runtime."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chargegrid.plans import (
    audit,
    clustering,
    deliveries,
    demand,
    history,
    ingest,
    network,
    siting,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        ingest,
        deliveries,
        network,
        demand,
        siting,
        clustering,
        audit,
        history,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
