"""Whole jobs and reports over one folder of stored tables.

Every public function here takes ``(spark, base_dir, ...)`` where ``base_dir``
holds ``activity_events.parquet`` and the other tables, and returns a
DataFrame.  Parameters after ``base_dir`` have defaults.  A report with a
plain SQL statement of what it returns has that statement in a ``.sql`` file
of the same name beside this module, written for DuckDB over the same
tables; the tests compare both.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
