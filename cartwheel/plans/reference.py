"""Reference SQL: what each job returns, written for DuckDB.

Each ``sql/<name>.sql`` file is one SELECT over the stored tables (as views
named after them) and over other reference relations; a line
``-- needs: a, b`` names those relations.  ``reference_sql(name)`` inlines
them as common table expressions, so the result is one self-contained
statement.  A line ``-- shadow: raw_events = other`` runs the whole chain
over the relation ``other`` in place of the stored table of that name.  The tests run these statements and compare them with the Spark
jobs on small tables.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources
from pathlib import Path

_extra_dirs: list[Path] = []


def add_sql_folder(folder) -> None:
    """Also look for ``<name>.sql`` in ``folder`` (after the library's own)."""
    path = Path(folder)
    if path not in _extra_dirs:
        _extra_dirs.append(path)
        _text.cache_clear()


@lru_cache(maxsize=None)
def _text(name: str) -> str:
    own = resources.files("cartwheel.plans").joinpath("sql", f"{name}.sql")
    if own.is_file():
        return own.read_text()
    for folder in _extra_dirs:
        candidate = folder / f"{name}.sql"
        if candidate.is_file():
            return candidate.read_text()
    raise KeyError(f"no reference SQL named {name}")


def _needs(name: str) -> list[str]:
    for line in _text(name).splitlines():
        if line.startswith("-- needs:"):
            return [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
    return []


def _shadows(name: str) -> list[tuple[str, str]]:
    out = []
    for line in _text(name).splitlines():
        if line.startswith("-- shadow:"):
            table, source = (x.strip() for x in line[len("-- shadow:"):].split("="))
            out.append((table, source))
    return out


def _body(name: str) -> str:
    return "\n".join(line for line in _text(name).splitlines()
                     if not line.startswith("--")).strip().rstrip(";")


def available() -> list[str]:
    """Names that have reference SQL."""
    folder = resources.files("cartwheel.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """One DuckDB statement computing ``name`` from the stored tables."""
    order: list[str] = []
    ctes: list[tuple[str, str]] = []

    def visit(n: str) -> None:
        for dep in _needs(n):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)
            ctes.append((n, _body(n)))

    for table, source in _shadows(name):
        for dep in _needs(source):
            visit(dep)
        # A plain CTE cannot see itself, so the shadow's own reference to
        # the table still reads the stored table.
        ctes.append((table, _body(source)))
    visit(name)
    ctes = ctes[:-1]
    if not ctes:
        return _body(name)
    text = ",\n".join(f"{n} AS (\n{body}\n)" for n, body in ctes)
    return f"WITH {text}\nSELECT * FROM (\n{_body(name)}\n)"
