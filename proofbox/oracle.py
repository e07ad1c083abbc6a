"""Reference SQL shipped beside the operators.

Each ``<name>.sql`` file states, in plain SQL over tables named like the domain tables, what one
job returns with its default parameters. The test suite runs these statements in DuckDB over the
same Parquet files and compares them with the Spark results.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("proofbox.operators",)


def reference_sql(name: str) -> str:
    for pkg in SQL_PACKAGES:
        f = resources.files(pkg).joinpath(f"sql/{name}.sql")
        if f.is_file():
            return f.read_text()
    raise KeyError(name)


def all_reference_sql() -> dict[str, str]:
    out = {}
    for pkg in SQL_PACKAGES:
        folder = resources.files(pkg).joinpath("sql")
        for f in folder.iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text()
    return out
