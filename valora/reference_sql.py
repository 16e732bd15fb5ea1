"""Reference SQL of the queries, for checking the Spark jobs against an independent engine.

Each query with a SQL statement of its result has a ``NAME.sql`` file beside
its code (``sources/sql`` or ``plans/sql``), written in DuckDB's dialect over
the raw tables as views of the same names.  A file may start with a line
``-- uses: a, b`` naming other statements it reads as if they were tables;
:func:`reference_sql` inlines those as common table expressions, so every
returned statement reads only the raw tables.
"""

from __future__ import annotations

import re
from importlib import resources

_FOLDERS = ("sources/sql", "plans/sql")
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def _files() -> dict[str, str]:
    out = {}
    root = resources.files("valora")
    for folder in _FOLDERS:
        d = root.joinpath(folder)
        if not d.is_dir():
            continue
        for f in d.iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out


def _deps(text: str) -> list[str]:
    m = _USES.search(text)
    return [d.strip() for d in m.group(1).split(",") if d.strip()] if m else []


def _body(text: str) -> str:
    return text.strip().rstrip(";")


def reference_sql(name: str, files: dict[str, str] | None = None) -> str | None:
    """Self-contained DuckDB statement of query ``name``, or None when it has none."""
    files = files if files is not None else _files()
    if name not in files:
        return None
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in path:
            raise ValueError(f"cyclic reference SQL: {' -> '.join(path + (n,))}")
        if n in order:
            return
        for d in _deps(files[n]):
            if d not in files:
                raise KeyError(f"{n}.sql uses {d}, which has no reference SQL")
            visit(d, path + (n,))
        order.append(n)

    visit(name, ())
    ctes = [f"{n} AS (\n{_body(files[n])}\n)" for n in order[:-1]]
    body = _body(files[name])
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n)"


def all_reference_sql() -> dict[str, str]:
    """Every query's self-contained reference statement, by query name.

    Files whose names start with ``_`` hold shared steps, not queries.
    """
    files = _files()
    return {n: reference_sql(n, files) for n in sorted(files) if not n.startswith("_")}
