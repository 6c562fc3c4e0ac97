"""Publishing finished tables: replace one table per DataFrame, trying them all.

``export_tables`` writes every table even when an earlier one fails, then raises one
error naming every failure, so a bad table never hides behind a reported success.
The writer is a parameter: ``jdbc_writer`` replaces database tables over JDBC,
``parquet_writer`` publishes new versions of Parquet tables (for a lake, or where no
database is at hand).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from lotwatch.sources import versions

TableWriter = Callable[[str, DataFrame], None]


class ExportFailed(Exception):
    """Raised after an export in which at least one table failed."""

    def __init__(self, failures: Mapping[str, Exception]) -> None:
        self.failures = dict(failures)
        super().__init__("failed tables: " + ", ".join(f"{name} ({err})" for name, err in self.failures.items()))


def jdbc_writer(url: str, properties: Mapping[str, str]) -> TableWriter:
    """Replace the database table named after each DataFrame, keeping its column names and order."""

    def write(name: str, df: DataFrame) -> None:
        df.write.jdbc(url, name, mode="overwrite", properties=dict(properties))

    return write


def parquet_writer(root: str) -> TableWriter:
    """Publish each DataFrame as the next version of the Parquet table ``<root>/<name>``.

    Nothing is deleted: the previous version stays until the caller removes it, and
    readers take the newest complete one (``versions.latest_version``).
    """

    def write(name: str, df: DataFrame) -> None:
        table = f"{root.rstrip('/')}/{name}"
        latest = versions.latest_version(df.sparkSession, table)
        versions.write_attempt(df, table, 0 if latest is None else latest.last_batch + 1)

    return write


def export_tables(tables: Mapping[str, DataFrame | Callable[[], DataFrame]], writer: TableWriter) -> list[str]:
    """Write every table with ``writer``; raise ``ExportFailed`` listing all failures.

    A table can be given as a function that builds it; failing to build it is a failure too.
    """
    failures: dict[str, Exception] = {}
    written = []
    for name, df in tables.items():
        try:
            writer(name, df() if callable(df) else df)
            written.append(name)
        except Exception as err:  # every table is attempted; failures are reported together
            failures[name] = err
    if failures:
        raise ExportFailed(failures)
    return written
