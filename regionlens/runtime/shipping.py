"""Serialize the library's executor-side functions for distribution with tasks."""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def pickle_modules_by_value(*modules: ModuleType) -> None:
    """Register modules to be pickled by value, so executors don't need the library installed.

    The modules may import each other, but no other part of this library.
    """
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
