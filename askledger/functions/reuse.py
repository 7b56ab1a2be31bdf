"""Memoization of column expressions, since each step in building one is a call into the JVM."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def reused(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Memoize an expression builder by its arguments and Spark context. No data is cached."""

    @lru_cache(maxsize=256)
    def build_cached(_context: SparkContext, *args, **kwargs) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        return build_cached(SparkContext._active_spark_context, *args, **kwargs)

    return wrapper
