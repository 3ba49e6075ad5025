"""Access to the input tables, stored in one directory as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickledger import schemas
from clickledger.sources.locations import read_table

TABLES = {
    "tracking": schemas.LOG_SCHEMA,
    "tracking_topic": schemas.TOPIC_SCHEMA,
    "connector_topic": schemas.TOPIC_SCHEMA,
    "fact_history": schemas.FACTS_SCHEMA,
    "job": schemas.JOBS_SCHEMA,
    "master_publisher": schemas.PUBLISHERS_SCHEMA,
    "publisher_profile": schemas.PROFILES_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables under `folder`."""

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        """Return a table's path, for jobs that take a location."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table and validate its schema."""
        return read_table(self.spark, self.location(table), TABLES[table])
