"""The ways in which a job refuses its input."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(RuntimeError):
    """The input cannot support the job."""


class MissingColumnsError(InputError):
    """A table lacks columns that the job needs."""

    def __init__(self, table: str, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"{table} lack required columns: {', '.join(self.missing)}")


class NoDataError(InputError):
    """A step produced no rows, so the steps after it have nothing to work on."""


class UnfinishedRunError(InputError):
    """A folder's tables are being written, or a stop has left them incomplete."""


def require_columns(table: DataFrame, required: Iterable[str], name: str) -> None:
    """Fail while the plan is built, before any job runs, if columns are absent."""
    missing = set(required) - set(table.columns)
    if missing:
        raise MissingColumnsError(name, missing)


def require_rows(table: DataFrame, message: str) -> None:
    """Fail with ``message`` if the table is empty."""
    if table.isEmpty():
        raise NoDataError(message)
