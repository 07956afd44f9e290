"""Find a report's query function by name in the plan modules."""

from __future__ import annotations

import importlib

PLAN_MODULES = [
    "quarry.plans.retail",
    "quarry.plans.employees",
    "quarry.plans.survey",
    "quarry.plans.books",
    "quarry.plans.store",
    "quarry.plans.insurance",
    "quarry.plans.vehicles",
    "quarry.plans.heart",
    "quarry.plans.quality",
    "quarry.plans.feed",
    "quarry.plans.exports",
    "quarry.plans.jobs",
    "quarry.plans.names",
    "quarry.plans.sales_tables",
]


def find_query(name: str):
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(mod_name)
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
