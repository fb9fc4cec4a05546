"""Fault injection helpers for crashing a job at a chosen point."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from unittest import mock


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def inject_crash(
    target_class: type,
    method_name: str,
    predicate: Callable[..., bool] | None = None,
    after: bool = False,
) -> AbstractContextManager:
    """Patch a method to raise `SimulatedCrash` before it runs, or afterwards if `after` is set.

    If `predicate` is given, only calls whose positional arguments satisfy it will crash.
    """
    original = getattr(target_class, method_name)

    def wrapper(self, *args, **kwargs):
        if predicate and not predicate(*args):
            return original(self, *args, **kwargs)
        if after:
            original(self, *args, **kwargs)
        raise SimulatedCrash(method_name)

    return mock.patch.object(target_class, method_name, wrapper)
