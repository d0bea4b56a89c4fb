"""Job discovery. A job is a function named ``run_<job>`` that takes a session and a source."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("plans", "quality", "reports", "streaming", "learning")
_PREFIX = "run_"


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"closebook.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for function_name, function in inspect.getmembers(
                module, inspect.isfunction
            ):
                if function_name.startswith(_PREFIX):
                    jobs[function_name.removeprefix(_PREFIX)] = function
    return jobs
