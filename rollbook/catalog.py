"""Job discovery and parsing of job settings."""

import inspect
import pkgutil
from ast import literal_eval
from collections.abc import Callable, Iterable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

from rollbook import plans

Job = Callable[..., DataFrame]

# String parsers by type annotation. Only parameters of these types are exposed as settings.
_SETTING_PARSERS: dict[object, Callable[[str], object]] = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    int | None: literal_eval,
    tuple[int, int] | None: literal_eval,
}


def jobs() -> dict[str, Job]:
    """Return public ``(spark, source) -> DataFrame`` functions in ``rollbook.plans``, by name."""
    jobs_by_name = {
        name: function
        for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
        for name, function in inspect.getmembers(import_module(module.name), _is_job)
    }
    return dict(sorted(jobs_by_name.items()))


def has_parameter(job: Job, param_name: str) -> bool:
    """Return whether the job has a parameter with the given name."""
    return param_name in inspect.signature(job).parameters


def get_job_settings(job: Job) -> dict[str, inspect.Parameter]:
    """Return the job parameters whose values can be parsed from strings."""
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.annotation in _SETTING_PARSERS
    }


def parse_settings(job: Job, assignments: Iterable[str]) -> dict[str, object]:
    """Parse strings like ``min_gain=5`` into job kwargs, raising ``ValueError`` if invalid."""
    settings, kwargs = get_job_settings(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in settings:
            raise ValueError(f"{job.__name__} has no setting {name}")
        try:
            kwargs[name] = _SETTING_PARSERS[settings[name].annotation](raw_value)
        except (ValueError, SyntaxError) as error:
            raise ValueError(f"{raw_value!r} is no value for {name}") from error
    return kwargs


def _is_job(value: object) -> bool:
    if not inspect.isfunction(value) or value.__name__.startswith("_"):
        return False
    signature = inspect.signature(value)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return takes_source and signature.return_annotation is DataFrame
