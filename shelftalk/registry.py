"""Discover the package's jobs and index them by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages
from types import ModuleType

from pyspark.sql import DataFrame

from shelftalk import plans, streaming

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
        if next(iter(inspect.signature(job).parameters)) == "spark"
    }


def discover_jobs() -> dict[str, Job]:
    """Collect jobs from every ``jobs`` or ``steps`` module in the batch and streaming packages."""
    jobs = {}
    for package in (plans, streaming):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            if module.name.endswith((".jobs", ".steps")):
                jobs |= get_module_jobs(import_module(module.name))
    return jobs
