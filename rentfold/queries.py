"""Exposes every job and query that runs on a data directory as an attribute of this module.

Public functions under `rentfold.plans` and `rentfold.streaming` that require only `(spark, data_dir)` and return a
DataFrame are discovered automatically, so new ones are available here and in the CLI without registration.
"""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from rentfold import plans, streaming


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and signature.return_annotation in (
        DataFrame,
        "DataFrame",
    )


def _find_queries() -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            yield from inspect.getmembers(import_module(module.name), _is_query)


QUERIES = dict(sorted(dict(_find_queries()).items()))


def __getattr__(name: str) -> Callable[..., DataFrame]:
    if name not in QUERIES:
        raise AttributeError(f"There is no query called {name}.")
    return QUERIES[name]
