"""Reference SQL for the jobs whose result is fully determined.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect, over the
source tables as views under their own names) what the Spark job of the
same name returns.  Shared building blocks (current rentals, the strict
dimensions and facts, ...) live in ``sql/_<name>.sql`` fragments, each one
common table expression; a job file names the fragments it needs on its
first line as ``-- needs: a, b``.  Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _fragment(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text().strip()


def _needs(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- needs:"):
        return []
    return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]


def _expand(names: list[str], seen: list[str]) -> None:
    for name in names:
        if name in seen:
            continue
        _expand(_needs(_fragment(name)), seen)
        seen.append(name)


def compose(job: str) -> str:
    """The complete query for ``job`` with its fragments as a WITH clause."""
    body = (SQL_DIR / f"{job}.sql").read_text().strip()
    order: list[str] = []
    _expand(_needs(body), order)
    body_lines = [ln for ln in body.splitlines() if not ln.startswith("-- needs:")]
    body = "\n".join(body_lines).strip().rstrip(";")
    if not order:
        return body
    ctes = []
    for name in order:
        lines = [ln for ln in _fragment(name).splitlines() if not ln.startswith("-- needs:")]
        ctes.append("\n".join(lines).strip().rstrip(";"))
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n) AS result"


def reference_sql() -> dict[str, str]:
    """All jobs that have reference SQL, by job name."""
    return {p.stem: compose(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
