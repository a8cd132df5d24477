"""Look up a job function of the library by its name."""

from __future__ import annotations

import importlib

PLAN_MODULES = ["processing", "reports", "polling", "archive", "analytics", "monitoring", "streams"]


def job(name: str):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"weatherwire.plans.{m}")
        f = getattr(mod, name, None)
        if callable(f) and getattr(f, "__module__", "") == mod.__name__:
            return f
    raise KeyError(name)
