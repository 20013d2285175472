"""Reference SQL for the jobs whose result a single SQL statement can state.

Each ``sql/<job>.sql`` file computes, in DuckDB's dialect over the raw tables registered as views under their own
names, what the job of the same name returns. The statements are deliberately naive (single-node windows over the
whole table, exact quantiles); they serve as independent checks of the distributed jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name)) as fh:
                out[name[:-4]] = fh.read()
    return out
