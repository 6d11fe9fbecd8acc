"""Reference SQL of the queries, for checking the Spark plans against an
independent engine (DuckDB) over the same tables registered as views.

Each ``sql/<name>.sql`` file states one relation. A first line
``-- needs: a, b`` names the relations it reads besides the landed tables;
:func:`reference_sql` inlines those as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _needs(name: str) -> list[str]:
    first = _text(name).splitlines()[0] if _text(name) else ""
    if not first.startswith("-- needs:"):
        return []
    return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]


def available() -> list[str]:
    """Names of all relations with reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """One self-contained SQL statement for relation ``name``."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in path:
            raise ValueError(f"cyclic SQL dependency: {' -> '.join(path + (n,))}")
        for dep in _needs(n):
            visit(dep, path + (n,))
        if n not in order:
            order.append(n)

    visit(name, ())
    body = _text(name)
    ctes = [f"{n} AS (\n{_text(n)}\n)" for n in order[:-1]]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n) AS result"
