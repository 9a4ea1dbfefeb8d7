"""Reference SQL queries for some jobs, stored next to them as ``<job>.sql``.

The queries target DuckDB, over views named after the input tables. They favor readability over
scalability and allow a job's result to be verified without Spark.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return list(_SQL_FILES)


def render_job_sql(job: str) -> str:
    """Return a job's SQL with each ``{other_job}`` placeholder expanded into a subquery."""
    sql = _SQL_FILES[job].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z]+_[a-z_]+)\}", lambda match: f"(\n{render_job_sql(match[1])})", sql
    )
