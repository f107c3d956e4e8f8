"""Reusing column expressions within one application."""

import functools
from collections.abc import Callable

from pyspark.sql import SparkSession


def built_once(build: Callable) -> Callable:
    """Keep a function's expressions, since building large ones takes thousands of JVM calls."""

    @functools.cache
    def for_application(_context: object, *arguments: object) -> object:
        return build(*arguments)

    @functools.wraps(build)
    def reuse(*arguments: object) -> object:
        return for_application(SparkSession.active().sparkContext, *arguments)

    return reuse
