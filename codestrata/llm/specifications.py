"""Reference implementations of some jobs in plain DuckDB SQL over ``documents``. Tests compare the jobs to them."""

from importlib import resources


def statement(name: str) -> str:
    """Return the contents of ``sql/{name}.sql``."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
