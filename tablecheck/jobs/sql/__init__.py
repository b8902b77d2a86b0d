"""Reference SQL (DuckDB dialect) for each job's output, written against views named after the tables.

The queries favor clarity over scalability, and the tests compare each job with its reference
query. ``NAME.sql`` corresponds to the job of the same name. A ``-- uses: A, B`` directive prepends
the common table expressions (CTEs) from ``_A.sql`` and ``_B.sql``.
"""

import re
from importlib.resources import files

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in file_names
        if name.endswith(".sql") and name[0] != "_"
    )


def get_job_sql(job_name: str) -> str:
    """Return a job's reference query, including its shared CTEs."""
    return prepend_shared_ctes(_read_sql_file(job_name))


def prepend_shared_ctes(query: str) -> str:
    """Return ``query`` prefixed with the CTEs listed in its ``-- uses:`` directive, if any."""
    if not (uses_match := _USES_DIRECTIVE_PATTERN.search(query)):
        return query
    ctes = ",\n".join(
        _read_sql_file(f"_{name.strip()}") for name in uses_match[1].split(",")
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query}\n)"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
