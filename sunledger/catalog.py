"""Catalog of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sunledger.plans.dashboard import queries as dashboard
from sunledger.plans.energy import queries as energy
from sunledger.plans.health import queries as health
from sunledger.plans.ingest import queries as ingest
from sunledger.plans.models import queries as models
from sunledger.plans.registry import queries as registry
from sunledger.plans.upkeep import queries as upkeep
from sunledger.streaming import queries as streaming

# Any function in these modules with the signature `(spark, folder, settings)` is registered as a query.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        registry,
        dashboard,
        energy,
        upkeep,
        health,
        models,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "folder", "settings"]
}
