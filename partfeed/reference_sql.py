"""DuckDB statements of what the jobs compute, kept beside each job's code.

Each ``<job>.sql`` file states a job's result over the feed tables (registered
as views under their table names) in plain SQL, independently of the Spark
plan. They serve as executable specifications in the test-suite.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Every reference statement in the package, by job name."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    """The reference statement of job ``name``, without its comment lines."""
    path = sql_files()[name]
    lines = [ln for ln in path.read_text(encoding="utf-8").splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()
