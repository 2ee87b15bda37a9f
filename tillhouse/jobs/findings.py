"""Report data quality issues and fail jobs on constraint violations."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.constraints import Finding
from tillhouse.operators.frames import small_frame
from tillhouse.schemas import Table
from tillhouse.sources.store import Snapshot

FINDING_SCHEMA = "table_name string, kind string, rule_name string, bad_rows bigint"

_WARNING_LABELS = {
    Table.UNREADABLE_FILES: "Unreadable files",
    Table.FAULTY_ROWS: "Rows with unreadable dates or oversized numbers",
    Table.DISPUTED_INVOICES: "Invoices with several customers",
    Table.INVOICE_CONFLICTS: "Customers who share an invoice number",
    Table.REJECTED_LINES: "Lines that would break the fact's constraints",
}

log = logging.getLogger(__name__)


class Refused(Exception):
    """Raised when the data violates the rules listed in `findings`. Nothing is published."""

    def __init__(self, findings: Sequence[Finding]):
        self.findings = findings
        super().__init__(
            "; ".join("{}: {} {} ({})".format(*finding) for finding in findings)
        )

    def count(self, kind: str) -> int:
        """Return the total number of bad rows across findings of the given kind."""
        return sum(
            finding.bad_rows for finding in self.findings if finding.kind == kind
        )


def raise_on_violations(findings: Sequence[Finding]) -> None:
    """Raise `Refused` if any rule has bad rows."""
    if violations := sorted(finding for finding in findings if finding.bad_rows):
        raise Refused(violations)


def findings_to_df(spark: SparkSession, findings: Sequence[Finding]) -> DataFrame:
    """Convert findings to a DataFrame for storage."""
    return small_frame(spark, findings, FINDING_SCHEMA)


def log_bad_rows(snapshot: Snapshot, table: str, bad_rows: DataFrame) -> None:
    """Log the number of rows just written to a report or quarantine table, if any."""
    if count := bad_rows.count():
        log.warning(
            "%s: %d, listed in %s of %s",
            _WARNING_LABELS[table],
            count,
            table,
            snapshot.root,
        )
