"""A table of indicator values, updated incrementally as responses arrive or settings change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.operators import indicators
from shelfprice.operators.indicators import VALUE_KEY, IndicatorSelection
from shelfprice.sources.batch_tables import AppendTable, KeyedTable
from shelfprice.sources.loads import ArchiveColumns, IngestionTracker, LoadBatch
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.run_settings import RunSettings
from shelfprice.sources.storage import store

_KEY_SCHEMA = "codigo_indicador bigint, fecha date"
_REPORT_TYPE = (
    "struct<fetched_at: timestamp, response_id: bigint, row_pos: int, valor: double>"
)
REVISIONS_SCHEMA = f"""
    {_KEY_SCHEMA}, first_report {_REPORT_TYPE}, last_report {_REPORT_TYPE}, lowest double, highest double"""
VALUES_SCHEMA = f"{_KEY_SCHEMA}, valor double, response_id bigint, first_valor double, revised boolean"
CHANGES_SCHEMA = f"run_no int, old_valor double, {VALUES_SCHEMA}"


class IndicatorTable:
    """Maintains the current value per selected indicator and day, with a per-run change log.

    Each response is parsed once into revision summaries for every code and day, regardless of the
    settings. The summaries grow with the number of days, not the number of responses. Each run diffs
    the selected summaries against the stored values and writes only the changes: first to the change
    log, which commits the run, and then from the log to the table.
    """

    def __init__(self, outputs: Outputs):
        self._outputs = outputs
        tracking_columns = ArchiveColumns("response_id", "response_id")
        self._intake = IngestionTracker(
            outputs, "indicator_revisions", tracking_columns
        )
        self._revisions = KeyedTable(
            outputs, "indicator_revisions", REVISIONS_SCHEMA, VALUE_KEY
        )
        self._log = AppendTable(outputs, "indicator_changes", CHANGES_SCHEMA)
        self._values = KeyedTable(outputs, "indicator_table", VALUES_SCHEMA, VALUE_KEY)
        self.settings = RunSettings(outputs, "indicator_table", self._log)

    def sync(
        self, responses: DataFrame, selection: IndicatorSelection, num_batches: int = 1
    ) -> None:
        """Ingest new responses and update the table to match ``selection``.

        The result is equivalent to a full rebuild from all responses ingested so far. Nothing is
        written if there are no new responses and the selection is unchanged.
        """
        self._apply_log()
        self._intake.take(responses, num_batches, self._take_in)
        settings = {**selection.as_note(), "loads": len(self._revisions.labels())}
        if settings != self.settings.latest():
            run = self.settings.propose(settings)
            selected_values = indicators.get_current_values(
                self._revisions.read().filter(selection.holds())
            )
            changes = indicators.get_changed_values(
                self._values.read(), selected_values
            )
            self._log.append(run.label, changes.withColumn("run_no", F.lit(run.run_no)))
            self._apply_log()

    def values(self) -> DataFrame:
        """Return the stored indicator values."""
        return self._values.read()

    def changes(self) -> DataFrame:
        """Return the value changes from every run, labeled ``added``, ``revised`` or ``removed``."""
        old_value = F.col("old_valor")
        new_value = F.col("valor")
        change_kind = (
            F.when(old_value.isNull(), "added")
            .when(new_value.isNull(), "removed")
            .otherwise("revised")
        )
        changed_df = self._log.read().filter(~old_value.eqNullSafe(new_value))
        return changed_df.select(
            "run_no",
            *VALUE_KEY,
            change_kind.alias("change_kind"),
            old_value,
            new_value.alias("new_valor"),
        )

    def _take_in(self, batch: LoadBatch) -> None:
        parsed = store(indicators.parse_responses(batch.rows))
        failed_df = indicators.failed_responses(parsed).dropDuplicates(["response_id"])
        self._outputs.quarantine("failed_response_loads", failed_df, batch.label)
        revisions = store(
            indicators.summarize_revisions(indicators.get_dated_reports(parsed))
        )
        self._revisions.merge(batch.label, revisions, indicators.combine_revisions)

    def _apply_log(self) -> None:
        """Apply the latest logged run's changes to the table, unless already applied."""
        for label in self.settings.labels()[-1:]:
            changes = self._log.batch(label)
            is_deleted = F.col("valor").isNull()
            self._values.upsert(
                label, changes.filter(~is_deleted), changes.filter(is_deleted)
            )
