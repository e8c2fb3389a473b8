"""Reference SQL for DuckDB, one file per query, for tests of the jobs.

Each ``sql/<query>.sql`` file names the shared relation files it builds on
in a first ``-- uses:`` line (``chain``, ``labels``, ``risk``, ``defi``);
``query_sql`` puts those relations in front as one ``WITH RECURSIVE`` list.
The SQL reads the exported tables registered as views under their names.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BASES = {"chain": "chain_base", "labels": "label_base", "risk": "risk_base", "defi": "defi_base"}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def query_sql(name: str) -> str:
    """The complete DuckDB statement of query ``name``."""
    return compose((SQL_DIR / f"{name}.sql").read_text())


def compose(text: str) -> str:
    """A complete statement from SQL text in the ``-- uses:`` form."""
    first = text.splitlines()[0] if text else ""
    uses = first.split(":", 1)[1].split() if first.startswith("-- uses:") else []
    body = _strip_comments(text)
    if not uses:
        return f"WITH {body}" if re.match(r"^\w+ AS \(", body) else body
    relations = ",\n".join(_strip_comments((SQL_DIR / f"{BASES[u]}.sql").read_text()) for u in uses)
    joiner = ",\n" if re.match(r"^\w+ AS \(", body) else "\n"
    return f"WITH RECURSIVE\n{relations}{joiner}{body}"


def all_sql() -> dict[str, str]:
    """Reference SQL of every query that has a file."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.endswith("_base"))
    return {n: query_sql(n) for n in names}
