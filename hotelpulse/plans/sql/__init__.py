"""SQL statements for the batch jobs, one file per result, over tables registered
as views under their own names (``hotel_weather``, ``hotel_weather_drift``,
``landing_files``). Tests run it in DuckDB and compare with the Spark result."""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL text that states result ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
