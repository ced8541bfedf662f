"""Serialisation of Python helpers for executors that don't have this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions and classes by value so they ship with tasks that use them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
