"""Spark session configuration and shared scratch storage helpers."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Resource sizing and the master are left to spark-submit. These settings do not affect results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow double-quoted aliases in dashboard panel SQL, e.g. SUM(clicks) AS "Total clicks".
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_COALESCE_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with the recommended settings for these jobs."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh path under `spark.checkpoint.dir`, which every executor can reach.

    A local session without that setting gets a temporary checkpoint folder. On a cluster the
    setting is required, because a machine's own disk is lost with the machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialized(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to durable scratch storage and read them back to truncate their lineage."""
    path = scratch_folder(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` and unpersist on exit. Lost cache blocks are recomputed from lineage."""
    # Let AQE coalesce the cached plan, or even a few rows would use every shuffle partition.
    with setting(rows.sparkSession, _COALESCE_CACHED_PLANS, True):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation of known size, without Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
