"""Lending job registry. A job is a public function in a job package whose first parameters are ``spark, data_dir``."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature
from pkgutil import iter_modules

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "audits",
    "features",
    "incremental",
    "plans",
    "reports",
    "sources",
    "streaming",
)


def find_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name, in module order."""
    packages = (import_module(f"riskloom.{name}") for name in JOB_PACKAGES)
    modules = (
        import_module(module_info.name)
        for package in packages
        for module_info in iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if not name.startswith("_")
        and list(signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return job.__doc__.partition("\n")[0]
