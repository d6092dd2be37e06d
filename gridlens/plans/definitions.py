"""Reference implementations of the jobs in plain DuckDB SQL.

The queries are in the ``sql`` directories next to the jobs, one per file and named for what they
compute. They are written for clarity rather than speed, and the tests check job output against them.
"""

import re
from pathlib import Path


def sql_definitions() -> dict[str, str]:
    """Return every query by name, with the queries it depends on prepended as CTEs."""
    queries = {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        refs = [
            ref
            for ref in re.findall(r"\b(?:FROM|JOIN) (\w+)", queries[name])
            if ref in queries
        ]
        return list(
            dict.fromkeys(
                dep for ref in refs for dep in [*resolve_dependencies(ref), ref]
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{queries[cte]}\n)"
            for cte in [*resolve_dependencies(name), name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sorted(queries)}
