"""Audit queries over the tables and feeds at a store location."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import constraints, deliveries, publishing, reconciliation
from tillhouse.schemas import PRIMARY_KEYS, UNIQUE_KEYS
from tillhouse.sources.store import Replace, Store


def audit_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return orphaned foreign keys in the stored tables and feeds."""
    return constraints.find_orphan_keys(Store.open(spark, location))


def audit_unique_keys(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write the duplicate values of each unique key to a branch at `target`; return the counts per key."""
    store = Store.open(spark, location).branch(target)
    store = store.commit(
        {"repeated_keys": Replace(constraints.repeated_keys(store, UNIQUE_KEYS))}
    )
    return constraints.summarise_duplicate_keys(
        store, UNIQUE_KEYS, store["repeated_keys"]
    )


def audit_enumerations(spark: SparkSession, location: str) -> DataFrame:
    """Count each distinct gender, status and posting type, and flag whether the value is allowed."""
    return constraints.count_enum_values(Store.open(spark, location))


def audit_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Count nulls in the feed and invoice columns required for posting and billing."""
    return constraints.count_missing_values(
        Store.open(spark, location), constraints.REQUIRED_FOR_BILLING
    )


def audit_required_columns(spark: SparkSession, location: str) -> DataFrame:
    """Count nulls in the non-nullable columns of the stored tables."""
    store = Store.open(spark, location)
    requirements = {
        table: columns
        for table, columns in constraints.REQUIRED_BY_SCHEMA.items()
        if table in store
    }
    return constraints.count_missing_values(store, requirements)


def audit_primary_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count duplicate primary keys per stored table. Every merge relies on these keys being unique."""
    store = Store.open(spark, location)
    keys = [(table, columns) for table, columns in PRIMARY_KEYS if table in store]
    return constraints.summarise_duplicate_keys(
        store, keys, constraints.repeated_keys(store, keys)
    )


def reconcile_sales_postings(spark: SparkSession, location: str) -> DataFrame:
    """Return order lines whose stock issue, invoice line and payment do not reconcile."""
    return reconciliation.find_sales_mismatches(Store.open(spark, location))


def reconcile_purchase_postings(spark: SparkSession, location: str) -> DataFrame:
    """Return purchases whose receipt and payment do not reconcile."""
    return reconciliation.find_purchase_mismatches(Store.open(spark, location))


def audit_order_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Return orders whose status, lines and invoice are inconsistent."""
    return reconciliation.find_order_inconsistencies(Store.open(spark, location))


def feed_status_jumps(spark: SparkSession, location: str) -> DataFrame:
    """Return sales feed rows that revert an order to an earlier status or skip a status."""
    store = Store.open(spark, location)
    return reconciliation.find_invalid_status_transitions(store, store["sales_feed"])


def redelivered_files(spark: SparkSession, location: str) -> DataFrame:
    """Return purchase and sales files that duplicate an earlier file under a different name."""
    return deliveries.redelivered_files(Store.open(spark, location))


def late_postings(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of late postings and the maximum delay per ledger and month."""
    return deliveries.late_postings(Store.open(spark, location))


def publish_checked_tables(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Publish the business tables to a new checked store at `target`; return the quarantined rows."""
    published = publishing.publish_checked(
        Store.open(spark, location), Store.create_checked(spark, target)
    )
    return published["row_quarantine"].drop("row_json")
