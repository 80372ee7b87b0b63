"""Reference implementations of the jobs in DuckDB SQL.

The queries live in each package's ``sql`` directory. They favour clarity over speed and share no code with the jobs,
so tests can compare the two. A query reads source tables by name and the run timestamp from ``run``. It can include
another query with ``${name}``, and may shadow the tables that the included query reads.
"""

import re
from pathlib import Path

from marginbook.plans.clock import REPORTING_CLOCK

_SQL_DIRS = tuple(Path(__file__).parent.glob("*/sql"))


def load_sql_statement(name: str, *extra_dirs: Path) -> str:
    """Load ``<name>.sql``, expand its includes recursively and prepend the ``run`` CTE."""
    paths = {
        path.stem: path
        for sql_dir in (*_SQL_DIRS, *extra_dirs)
        for path in sql_dir.glob("*.sql")
    }

    def expand_includes(query_name: str) -> str:
        sql = re.sub(
            r"\$\{(\w+)\}",
            lambda match: expand_includes(match[1]),
            paths[query_name].read_text().strip(),
        )
        return f"(\n{sql}\n)"

    return f"WITH run AS (SELECT TIMESTAMP '{REPORTING_CLOCK}' AS clock)\nSELECT * FROM {expand_includes(name)}"
