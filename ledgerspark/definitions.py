"""Reference implementations of the built-in queries in plain DuckDB SQL.

The SQL favors clarity over speed, so it serves as both documentation and an independent check.
Each query's file is named after its function and stored in the ``sql`` directory next to its
module. The ``-- uses:`` line lists the files of shared common table expressions to prepend.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def get_definition_path(query: Callable) -> Path:
    """Return the path to the query's SQL file. Nondeterministic queries have no such file."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def load_definition(query: Callable) -> str:
    """Load the query's SQL as a single DuckDB statement over views named after the input tables."""
    body = get_definition_path(query).read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", body, re.MULTILINE)
    if not uses_match:
        return body
    cte_paths = (
        next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
        for name in uses_match[1].split(", ")
    )
    ctes = ",\n".join(path.read_text(encoding="utf-8").rstrip() for path in cte_paths)
    return f"WITH RECURSIVE\n{ctes}\nSELECT * FROM (\n{body})"
