"""The job catalog: every public function that takes ``(spark, source, settings)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from studyloom import models, plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all job functions and return them keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:3] == [
                    "spark",
                    "source",
                    "settings",
                ]:
                    jobs[name] = function
    return jobs
