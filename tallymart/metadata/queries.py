"""Collection-metadata jobs over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.metadata.collection_table import load_collections
from tallymart.metadata.json_keys import count_json_keys
from tallymart.sources.scratch import scratch_folder
from tallymart.sources.stores import ParquetStore
from tallymart.sources.tables import DataFolder


def collection_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the collection table, enforcing constraints; return each entry's outcome."""
    store = ParquetStore(spark, scratch_folder(spark, "collections"))
    return load_collections(store, DataFolder(spark, data_dir)["collection_entries"])


def collection_metadata_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each key and value type in the collections' JSON metadata."""
    return count_json_keys(
        DataFolder(spark, data_dir)["collection_entries"], "cmetadata"
    )
