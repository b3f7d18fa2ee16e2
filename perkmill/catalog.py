"""Discover each package's named queries: functions that take ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import get_type_hints

from pyspark.sql import DataFrame

PACKAGES = (
    "cashback",
    "ledger",
    "clients",
    "marks",
    "referrals",
    "venues",
    "insights",
    "streaming",
)


def discover_queries(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Collect each ``queries`` module's public DataFrame-returning functions, keyed by name."""
    queries = {}
    for package in packages:
        module = import_module(f"perkmill.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and get_type_hints(function)["return"] is DataFrame:
                queries[name] = function
    return queries
