"""Entry points for running data quality checks on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.quality import keys, mart_checks, suspects
from tallymart.quality.legacy_mart import compare_with_legacy
from tallymart.quality.profile import profile_columns
from tallymart.sources.schemas import SOURCE_TABLES
from tallymart.sources.stores import extract_tables, store_in_scratch
from tallymart.sources.tables import DataFolder, data_folder_store


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys that would fan out mart rows or violate table constraints."""
    return keys.find_key_violations(DataFolder(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned IDs for every foreign key used by the load."""
    return keys.find_orphans(DataFolder(spark, data_dir))


def order_items_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines, reporting line number conflicts and revenue from duplicates."""
    return keys.deduplicate_order_lines(DataFolder(spark, data_dir)["order_items"])


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts and string lengths for every source column."""
    return profile_columns(
        extract_tables(data_folder_store(spark, data_dir), SOURCE_TABLES)
    )


def mart_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine warehouse rows that are silently dropped from the mart, each with its reason."""
    dropped = mart_checks.find_dropped_rows(DataFolder(spark, data_dir))
    return store_in_scratch(mart_checks.QUARANTINE_TABLE, dropped)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and amounts between the landing zone and the mart."""
    return mart_checks.reconcile_layers(DataFolder(spark, data_dir))


def mart_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mart rows per month with a missing header, customer, salesman or amount."""
    return mart_checks.measure_completeness(DataFolder(spark, data_dir))


def phone_mask_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incompletely masked phone numbers and count the mart rows that expose them."""
    return mart_checks.find_phone_leaks(DataFolder(spark, data_dir))


def mart_tie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mart groups whose amounts would be nondeterministic without a fixed line order."""
    return mart_checks.find_tie_groups(DataFolder(spark, data_dir))


def suspect_order_lines(
    spark: SparkSession,
    data_dir: str,
    quantity_factor: int = 200,
    price_factor: int = 2,
) -> DataFrame:
    """Find order lines whose quantity or price is an outlier for the product, suggesting a typo."""
    lines = DataFolder(spark, data_dir)["order_items"]
    return suspects.find_outlier_lines(lines, quantity_factor, price_factor)


def unmatched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns exceeding a customer's prior purchases, suggesting lost or misassigned sales."""
    return suspects.find_excess_returns(DataFolder(spark, data_dir))


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate customers, whose sales would be split across IDs in the marts."""
    return suspects.find_duplicate_customers(DataFolder(spark, data_dir))


def legacy_mart_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy mart with a rebuild, accepting only differences caused by line order."""
    tables = DataFolder(spark, data_dir)
    return compare_with_legacy(tables, tables["dm_sales_legacy"])
