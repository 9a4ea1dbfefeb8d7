"""Discover jobs: public functions in the job packages that take a session and a directory first."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from domigrid import plans, streaming

_LEADING_PARAMETERS = (["spark", "data_dir"], ["spark", "folder"], ["spark", "out_dir"])


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_defined_in_module = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if is_defined_in_module and not name.startswith("_"):
                    if (
                        list(inspect.signature(member).parameters)[:2]
                        in _LEADING_PARAMETERS
                    ):
                        jobs[name] = member
    return jobs
