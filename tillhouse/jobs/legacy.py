"""Import sales from a legacy normalised layer that did not enforce constraints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.jobs.findings import log_bad_rows
from tillhouse.plans.legacy import validate_lines
from tillhouse.plans.star import to_fact_rows
from tillhouse.schemas import Table
from tillhouse.scratch import materialize
from tillhouse.sources.store import TableStore


def import_legacy_fact(
    store: TableStore, legacy_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Publish valid lines as the fact table and return it. Quarantine invalid lines with a reason."""
    lines = materialize(validate_lines(legacy_tables))
    is_valid = col("reason").isNull()
    published = store.publish(
        {
            Table.FACT: to_fact_rows(lines.filter(is_valid), "invoice_line_id"),
            Table.REJECTED_LINES: lines.filter(~is_valid).drop(
                "customer_id", "invoice_ts"
            ),
        }
    )
    log_bad_rows(published, Table.REJECTED_LINES, published.read(Table.REJECTED_LINES))
    return published.read(Table.FACT)
