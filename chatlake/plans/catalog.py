"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chatlake.plans import (
    audience,
    chat,
    files,
    gifts,
    models,
    nicknames,
    scans,
    stores,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        files,
        stores,
        scans,
        nicknames,
        chat,
        gifts,
        audience,
        models,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
