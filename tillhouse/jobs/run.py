"""End-to-end pipeline from workbooks to exported marts, with checkpoints for resuming a run."""

import logging
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from tillhouse.jobs.export import export_marts, read_marts
from tillhouse.jobs.landing import land_workbooks, profile_source, refuse_if_unreadable
from tillhouse.jobs.refresh import refresh_warehouse
from tillhouse.operators.frames import small_frame
from tillhouse.schemas import Table
from tillhouse.sources.store import TableStore
from tillhouse.sources.workbooks import Workbooks, read_workbooks

STEPS = ("profile", "land", "build", "export")

_RUN_NOTE_KEY = "whole_run"
_PROGRESS_SCHEMA = (
    "step_no int, step_name string, finished_in_run int, row_count bigint"
)

log = logging.getLogger(__name__)


def default_export_root(warehouse: TableStore) -> str:
    """Return the default export directory for a warehouse's marts."""
    return f"{warehouse.root}/exports"


class WholeRun:
    """Profile XLSX files, land them, rebuild the warehouse and export the marts.

    Each step is a method that can be called independently and returns its output row count.
    Only the first two need `files`. The `after_staging` hook runs during the build, before anything is
    published, and can abort the run by raising. With `require_readable`, a source with no readable
    files fails the run instead of emptying the warehouse.
    """

    def __init__(
        self,
        files: DataFrame | None,
        warehouse: TableStore,
        export_root: str | None = None,
        after_staging: Callable[[DataFrame], None] | None = None,
        require_readable: bool = True,
    ):
        self.files = files
        self.warehouse = warehouse
        self.export_root = export_root or default_export_root(warehouse)
        self._after_staging = after_staging
        self._require_readable = require_readable

    def start(self, resume: bool = False) -> DataFrame:
        """Run the steps in order and return `progress()`. An error aborts the remaining steps.

        With `resume`, steps completed by earlier runs are skipped. If the input files have changed,
        the pipeline restarts from the first step.
        """
        checkpoint = self._record()
        fingerprint = (
            checkpoint.get("source") if self.files is None else self._fingerprint()
        )
        if not resume or fingerprint != checkpoint.get("source"):
            checkpoint = {"runs": 0, "steps": {}, "source": fingerprint}
        checkpoint["runs"] += 1
        self._save(checkpoint)
        for step in STEPS:
            if step not in checkpoint["steps"]:
                row_count = getattr(self, step)()
                log.info("Finished %s: %d rows", step, row_count)
                checkpoint["steps"][step] = (checkpoint["runs"], row_count)
                self._save(checkpoint)
        return self.progress()

    def progress(self) -> DataFrame:
        """Return `step_no, step_name, finished_in_run, row_count`, with nulls for unfinished steps."""
        finished = self._record()["steps"]
        steps = [
            (step_no, step, *finished.get(step, (None, None)))
            for step_no, step in enumerate(STEPS, start=1)
        ]
        return small_frame(self.warehouse.spark, steps, _PROGRESS_SCHEMA)

    def profile(self) -> int:
        return profile_source(self.warehouse, self._workbooks).count()

    def land(self) -> int:
        return land_workbooks(self.warehouse, self._workbooks).count()

    def build(self) -> int:
        raw = self.warehouse.read(Table.LANDING)
        published = refresh_warehouse(
            self.warehouse, raw, after_staging=self._after_staging
        )
        return published.read(Table.FACT).count()

    def export(self) -> int:
        marts = read_marts(self.warehouse.snapshot())
        sizes = export_marts(self.warehouse.spark, self.export_root, marts)
        self.warehouse.publish({Table.EXPORT_SIZES: sizes})
        return sizes.filter(col("table_name") == Table.FACT).first().row_count

    @cached_property
    def _workbooks(self) -> Workbooks:
        workbooks = read_workbooks(self.files)
        if self._require_readable:
            refuse_if_unreadable(self.warehouse, workbooks)
        return workbooks

    def _fingerprint(self) -> list[int]:
        return list(
            self.files.agg(
                count("*"), bit_xor(xxhash64("file_name", "file_bytes"))
            ).first()
        )

    def _record(self) -> dict:
        return self.warehouse.snapshot().notes.get(
            _RUN_NOTE_KEY, {"runs": 0, "steps": {}}
        )

    def _save(self, checkpoint: dict) -> None:
        with self.warehouse.transaction() as txn:
            txn.notes[_RUN_NOTE_KEY] = checkpoint
