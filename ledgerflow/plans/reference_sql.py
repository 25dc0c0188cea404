"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``<query>.sql`` beside this module is a SELECT over views named after the
landed tables; queries built on bronze or silver may use the shared CTEs of
``_silver_ctes.sql`` (``bronze_transactions``, ``silver``). Tests run them in
DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

import pathlib

SQL_DIR = pathlib.Path(__file__).resolve().parent / "sql"
_USES_CTES = ("bronze_transactions", "silver", "runs", "heads", "typed")


_FX_CTES = ("fx_runs", "raw_fx", "fx_flat", "fx_candidates")


def _ctes(file: str) -> str:
    text = (SQL_DIR / file).read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


_ACCOUNT_CTES = ("snapshot",)


def _uses(body: str, names) -> bool:
    return any(f"FROM {t}" in body or f"JOIN {t}" in body for t in names)


def reference_sql(name: str) -> str:
    """Full DuckDB text of the reference query ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    parts = []
    if _uses(body, _FX_CTES):
        parts.append(_ctes("_fx_ctes.sql"))
    if _uses(body, _USES_CTES):
        parts.append(_ctes("_silver_ctes.sql"))
    if _uses(body, _ACCOUNT_CTES):
        parts.append(_ctes("_account_ctes.sql"))
    if not parts:
        return body
    # the shared CTEs come first; a query's own WITH list continues them
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(parts) + ",\n" + body[5:]
    return "WITH " + ",\n".join(parts) + "\n" + body


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
