"""Queries that check constraints, reconcile builds and migrate an unvalidated legacy normalised layer."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.legacy import import_legacy_fact
from tillhouse.operators import constraints
from tillhouse.plans.cleaning import valid_rows
from tillhouse.plans.legacy import LEGACY_RULES, legacy_customers
from tillhouse.plans.load_reports import reconcile_builds
from tillhouse.plans.normalised import invoice_conflicts
from tillhouse.queries import inputs
from tillhouse.sources.datasets import read_both_loads, read_legacy_layer


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nulls in each column of the legacy layer."""
    return constraints.check_required(read_legacy_layer(spark, data_dir), LEGACY_RULES)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary and unique key violations in the legacy layer."""
    return constraints.check_keys(read_legacy_layer(spark, data_dir), LEGACY_RULES)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys in the legacy layer."""
    return constraints.check_parents(read_legacy_layer(spark, data_dir), LEGACY_RULES)


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows in the legacy layer that fail the positive value or minimum date checks."""
    return constraints.check_values(read_legacy_layer(spark, data_dir), LEGACY_RULES)


def invoice_customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multi-customer invoices across both loads, broken down by customer."""
    return invoice_conflicts(valid_rows(read_both_loads(spark, data_dir)))


def build_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue between the direct build and the warehouse."""
    return reconcile_builds(inputs.load_valid_rows(spark, data_dir))


def legacy_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table built from the legacy layer, quarantining invalid lines."""
    return import_legacy_fact(
        inputs.new_store(spark), read_legacy_layer(spark, data_dir)
    )


def legacy_customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the legacy layer."""
    return legacy_customers(read_legacy_layer(spark, data_dir))
