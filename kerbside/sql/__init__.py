"""Reference SQL for DuckDB: the day-one warehouse and queries over it, as a test of the Spark jobs.

``pipeline.sql`` states staging, the dimensions, the quarantine, the fact and
the monthly report as common table expressions over the raw tables; each
``<query>.sql`` is the final SELECT of one query.  Results must equal the
Spark job of the same name on the same raw tables.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
PIPELINE = "pipeline"


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB SQL."""
    ctes = _strip_comments((HERE / f"{PIPELINE}.sql").read_text())
    out = {}
    for path in sorted(HERE.glob("*.sql")):
        if path.stem == PIPELINE:
            continue
        body = _strip_comments(path.read_text())
        if re.match(r"(?i)^with\s", body):
            out[path.stem] = f"WITH {ctes},\n{body[4:].lstrip()}"
        else:
            out[path.stem] = f"WITH {ctes}\n{body}"
    return out
