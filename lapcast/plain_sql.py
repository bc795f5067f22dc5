"""Reference implementations of the jobs in single-node DuckDB SQL.

The statements are stored next to the jobs, in ``sql/<job>.sql``. They make no attempt to scale,
which keeps them short enough to read as specifications, and each job is tested against its own.
A statement may select from another by name; those starting with ``_`` are only shared CTEs.
"""

from __future__ import annotations

import re
from importlib import resources


def build_statements() -> dict[str, str]:
    """Build a self-contained query over the input tables for each job that has a SQL file."""
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("plans", "streaming")
        for file in (resources.files("lapcast") / package / "sql").iterdir()
    }

    def resolve_dependencies(name: str) -> list[str]:
        sources = sorted(
            queries.keys() & re.findall(r"(?:FROM|JOIN) (\w+)", queries[name])
        )
        return [dep for source in sources for dep in resolve_dependencies(source)] + [
            name
        ]

    def build_statement(name: str) -> str:
        ctes = [
            f"{dep} AS (\n{queries[dep]})"
            for dep in dict.fromkeys(resolve_dependencies(name))
        ]
        return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"

    return {
        name: build_statement(name)
        for name in sorted(queries)
        if not name.startswith("_")
    }
