"""Reference DuckDB SQL implementations of the exact corpus jobs. They are brute force and meant for small tables."""

from importlib.resources import files


def get_job_sql(job_name: str) -> str:
    """Return the reference SQL for the named job in ``tablecheck.llm.jobs``."""
    return (files(__name__) / f"{job_name}.sql").read_text(encoding="utf-8")
