"""Discovery of the library's entry points by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("sources", "plans", "quality", "analytics", "learning", "streaming")


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions that require only a session and a root path and return a DataFrame."""
    entry_points = {}
    for name in _PACKAGES:
        package = importlib.import_module(f"landfall.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            entry_points.update(
                inspect.getmembers(
                    importlib.import_module(module_info.name), _is_entry_point
                )
            )
    return entry_points


def _is_entry_point(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    takes_root = required_params in (["spark", "root"], ["spark", "source_root"])
    return takes_root and signature.return_annotation is DataFrame
