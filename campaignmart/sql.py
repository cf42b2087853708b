"""Independent DuckDB reference queries over the raw tables. Tests compare each exact job's output with its query."""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_sql(job: Callable) -> bool:
    """Return whether the job has a reference query. False for estimates and models, which SQL can't express."""
    return _get_sql_file(job).is_file()


def load_job_sql(job: Callable) -> str:
    """Load `sql/<job name>.sql` from the job's package and prepend the shared CTEs."""
    return with_shared_ctes(_get_sql_file(job).read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Wrap the query so it can reference the CTEs shared by most jobs, such as `newest` and `usable`."""
    shared_ctes = (
        files("campaignmart.operators") / "sql" / "shared_steps.sql"
    ).read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query})"


def _get_sql_file(job: Callable) -> Traversable:
    package, _, _ = job.__module__.rpartition(".")
    return files(package) / "sql" / f"{job.__name__}.sql"
