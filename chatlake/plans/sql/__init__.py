"""DuckDB SQL reference queries for the plans with their default parameters.

The tests compare each plan's output with its reference query. A query reads the tables of a data
directory as views of the same names, and can include another file in this package as the subquery ``${name}``.
"""

from __future__ import annotations

import re
from importlib import resources


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining referenced files as subqueries."""
    template = (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists. Approximate and ML-based plans have no reference query."""
    return (resources.files(__name__) / f"{name}.sql").is_file()
