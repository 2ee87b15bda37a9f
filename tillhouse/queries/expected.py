"""Reference SQL, in DuckDB's dialect, that defines expected query results."""

from importlib import resources

_USES_PREFIX = "-- Uses: "


def load_expected_sql(name: str) -> str:
    """Return `sql/<name>.sql` as a single statement over the input tables.

    A file can list other files on a `-- Uses: one, other` line to include them as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            resources.files(__package__)
            .joinpath("sql", f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(", "):
                    add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
