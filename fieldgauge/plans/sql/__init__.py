"""Simple reference implementations of the queries in DuckDB SQL, which the tests compare results against.

Each file is a single SELECT over the input tables. A ``-- uses: a, b AS c`` directive on the first line
exposes the results of ``a.sql`` and ``b.sql`` as the CTEs ``a`` and ``c``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from pathlib import Path


class StatementRegistry(Mapping[str, str]):
    """Maps query names to complete SQL statements, loaded from this directory and any ``extra_dirs``."""

    def __init__(self, *extra_dirs: Path) -> None:
        sql_dirs = (Path(__file__).parent, *extra_dirs)
        self._texts = {
            file.stem: file.read_text("utf-8")
            for sql_dir in sql_dirs
            for file in sql_dir.rglob("*.sql")
        }

    def __getitem__(self, name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in self._parts(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def __contains__(self, name: object) -> bool:
        return name in self._texts

    def __iter__(self) -> Iterator[str]:
        return iter(self._texts)

    def __len__(self) -> int:
        return len(self._texts)

    def _parts(self, reference: str) -> dict[str, str]:
        name, _, alias = reference.partition(" AS ")
        uses_match = re.match(r"-- uses: (.*)", self._texts[name])
        ctes = {}
        for dependency in uses_match[1].split(", ") if uses_match else ():
            ctes |= self._parts(dependency)
        return ctes | {alias or name: self._texts[name]}
