"""Reference queries in DuckDB SQL that define each job's expected output. Tests compare job results against them."""

from importlib import resources

_JOB_DIRS = ("plans", "streaming")
_INCLUDE_PREFIX = "-- with:"


def load_reference_sql(name: str) -> str:
    """Load the query ``sql/<name>.sql`` from the job's package.

    A first line of the form ``-- with: a, b`` includes the named queries as common table expressions.
    """
    paths = [
        resources.files("lagline") / job_dir / "sql" / f"{name}.sql"
        for job_dir in _JOB_DIRS
    ]
    sql = next((path for path in paths if path.is_file()), paths[0]).read_text(
        encoding="utf-8"
    )
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(_INCLUDE_PREFIX):
        return sql
    cte_names = [
        cte_name.strip()
        for cte_name in first_line.removeprefix(_INCLUDE_PREFIX).split(",")
    ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{load_reference_sql(cte_name)})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
