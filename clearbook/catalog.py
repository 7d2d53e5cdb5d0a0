"""Discover the jobs that run on a data directory and parse their string arguments."""

import ast
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from clearbook import plans

Job = Callable[..., DataFrame]


def discover_table_jobs() -> dict[str, Job]:
    """Return the public `clearbook.plans` functions whose first parameters are `(spark, data_dir)`."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, job in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                job.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(job).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = job
    return jobs


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return job.__doc__.splitlines()[0]


def get_default_params(job: Job) -> dict[str, object]:
    """Return the job's optional parameters and their default values."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _parse_by_default_type(default: object, text: str) -> object:
    if isinstance(default, tuple):
        return tuple(
            _parse_by_default_type(default[0], item) for item in text.split(",")
        )
    if isinstance(default, datetime):
        timestamp = datetime.fromisoformat(text)
        return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
    if isinstance(default, date):
        return date.fromisoformat(text)
    return text if isinstance(default, str) else ast.literal_eval(text)


def parse_job_arguments(job: Job, raw_args: Mapping[str, str]) -> dict[str, object]:
    """Parse each argument based on the type of its default. Tuple items are comma-separated."""
    defaults = {
        name: value
        for name, value in get_default_params(job).items()
        if name != "output"
    }
    arguments = {}
    for name, text in raw_args.items():
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}, only {list(defaults)}."
            )
        try:
            arguments[name] = _parse_by_default_type(defaults[name], text)
        except (SyntaxError, ValueError) as exc:
            raise ValueError(f"Cannot read {text!r} as a value of {name}.") from exc
    return arguments
