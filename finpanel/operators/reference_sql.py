"""Reference SQL (DuckDB dialect) stating what several operators return.

Each `sql/<name>.sql` file states one query over the stored tables registered
as views under their table names. Shared steps live in `sql/cte/<step>.sql` as
named CTEs; a `-- needs: a, b` header line pulls them in (recursively, once
each, in dependency order). Tests run these against DuckDB and compare with
the Spark operators.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _needs(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- needs:"):
            return [n.strip() for n in line[len("-- needs:") :].split(",") if n.strip()]
    return []


def _strip_header(text: str) -> str:
    return "\n".join(l for l in text.splitlines() if not l.strip().startswith("--")).strip()


def _collect(name: str, seen: list[str]) -> None:
    text = (SQL_DIR / "cte" / f"{name}.sql").read_text()
    for dep in _needs(text):
        if dep not in seen:
            _collect(dep, seen)
    if name not in seen:
        seen.append(name)


def available(sql_dir: Path | None = None) -> list[str]:
    return sorted(p.stem for p in (sql_dir or SQL_DIR).glob("*.sql"))


def reference_sql(name: str, sql_dir: Path | None = None) -> str:
    """The full, standalone SQL text of query `name` (from `sql_dir` when
    given; shared steps always come from this package)."""
    text = ((sql_dir or SQL_DIR) / f"{name}.sql").read_text()
    order: list[str] = []
    for dep in _needs(text):
        _collect(dep, order)
    body = _strip_header(text)
    if not order:
        return body
    ctes = ",\n".join(_strip_header((SQL_DIR / "cte" / f"{n}.sql").read_text()) for n in order)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
