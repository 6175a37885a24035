"""Persist the settings used to build a table, so that configuration changes can be detected."""

from typing import NamedTuple

from shelfprice.sources.batch_tables import AppendTable, KeyedTable
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.storage import read_metadata, write_metadata

_LABEL = "run_"


class Run(NamedTuple):
    """A run's 1-based number and the label under which it must commit its batch."""

    run_no: int
    label: str


class RunSettings:
    """Per-run settings for a table, stored as JSON files alongside it.

    Settings take effect only once the table commits a batch under the run's label, so the latest
    settings always match the stored rows, even if a run is interrupted.
    """

    def __init__(self, outputs: Outputs, name: str, table: AppendTable | KeyedTable):
        self._spark = outputs.spark
        self._folder = outputs.path(f"{name}_settings")
        self._table = table

    def labels(self) -> list[str]:
        """Return the labels of the committed runs, oldest first."""
        return [label for label in self._table.labels() if label.startswith(_LABEL)]

    def of(self, label: str) -> dict:
        """Return the settings of the run with this label."""
        return read_metadata(self._spark, f"{self._folder}/{label}.json")

    def latest(self) -> dict | None:
        """Return the settings of the latest committed run, or None if there is none."""
        labels = self.labels()
        return self.of(labels[-1]) if labels else None

    def propose(self, settings: dict) -> Run:
        """Stage the next run's settings, overwriting those of any uncommitted attempt."""
        run_no = len(self.labels()) + 1
        write_metadata(self._spark, f"{self._folder}/{_LABEL}{run_no}.json", settings)
        return Run(run_no, f"{_LABEL}{run_no}")
