"""Catalogue of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from gaugeline.plans import (
    bridges,
    delivery,
    entities,
    models,
    observations,
    quality,
    registry,
    rehearsals,
    requests,
    streams,
    summaries,
)

MODULES = [
    requests,
    observations,
    entities,
    registry,
    delivery,
    bridges,
    quality,
    summaries,
    models,
    streams,
]


def _discover_plans(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


PLANS = _discover_plans(*MODULES)

# Same as PLANS, but plans that post are replaced by their dry-run variants.
REHEARSED_PLANS = PLANS | _discover_plans(rehearsals)
