"""Look up a job function of ``marketlens.plans`` by its name."""

from __future__ import annotations

import importlib
import pkgutil

import marketlens.plans as plans


def find_job(name: str):
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"marketlens.plans.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)
