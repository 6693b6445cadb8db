"""DuckDB reference queries, by job name, defining the expected output of corpus jobs that can be expressed in SQL."""

from importlib import resources


def load_sql(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
