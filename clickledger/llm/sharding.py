"""Split a corpus into shuffled shards stratified by source, using only Spark SQL."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from clickledger.llm.corpus import materialize
from clickledger.session import SHUFFLE_PARTITIONS

_MIN_RANGES = 4096


def assign_shards(
    docs: DataFrame, n_shards: int, by: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive `slot` within that shard.

    Rows are ranked within each source (the `by` column) in seeded random order. Row r of n gets
    the fractional rank (r + phase) / n, where phase is a random per-source offset that keeps small
    sources from clustering. Sorting by fractional rank interleaves the sources proportionally, and
    the result is split evenly. Shard sizes differ by at most one row, and any contiguous range of
    slots also preserves the source distribution.

    Both rankings are partitioned into ranges with precomputed row counts, so no single task
    processes an entire source.

    Returns `doc_id`, `shard`, `slot` and the input row as `doc`. Text is not required and may be
    null, long or absent. Null sources form one group. Rows with duplicate or null IDs each get
    their own slot, with ties broken by content hash. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_ranges = max(
        _MIN_RANGES, 16 * int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    )
    random_key = _uniform_hash(lit(seed), col("doc_id"))
    df = docs.select(
        to_json(array(by)).alias("source"),
        floor(random_key * n_ranges).alias("range"),
        random_key.alias("draw"),
        struct("*").alias("doc"),
    )
    source_ranges = _with_range_offsets(
        df.groupBy("source", "range").count(), ["source"], "range"
    )
    source_ranges = source_ranges.withColumn(
        "phase", _uniform_hash(lit(seed), col("source"))
    )
    step_offsets = _with_range_offsets(count_steps(source_ranges, n_ranges), [], "step")

    rank, phase = col("rank"), col("phase")
    df = _with_rank(
        df, source_ranges, ["source", "range"], ["draw", xxhash64(to_json("doc"))]
    )
    df = df.select(
        _bucket_for_rank(rank, n_ranges, phase).alias("step"),
        ((rank + phase) / col("total")).alias("fraction"),
        "source",
        "doc",
    )
    shard = _bucket_for_rank(rank, n_shards)
    return _with_rank(df, step_offsets, ["step"], ["fraction", "source"]).select(
        "doc.doc_id",
        shard.cast("int").alias("shard"),
        (rank - _first_rank(shard, n_shards)).alias("slot"),
        "doc",
    )


def count_steps(source_ranges: DataFrame, n_steps: int) -> DataFrame:
    """Count the fractional ranks in each `step`, one of `n_steps` equal-width buckets in [0, 1).

    Each range represents `count` ranks starting at offset `before`, in a source with the given
    `total` and `phase`. Its overlap with each step is computed arithmetically, so the cost scales
    with the number of ranges rather than rows.
    """
    start = col("before")
    end = col("before") + col("count")
    step, phase = col("step"), col("phase")
    spanned_steps = sequence(
        _bucket_for_rank(start, n_steps, phase),
        _bucket_for_rank(end - 1, n_steps, phase),
    )
    overlap_start = greatest(start, _first_rank(step, n_steps, phase))
    overlap_end = least(end, _first_rank(step + 1, n_steps, phase))
    overlaps = source_ranges.withColumn("step", explode(spanned_steps))
    return overlaps.groupBy("step").agg(
        F.sum(overlap_end - overlap_start).alias("count")
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write `assign_shards` output to new `shard=N` Parquet partitions, sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _uniform_hash(*columns: Column) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def _bucket_for_rank(rank: Column, n_buckets: int, phase: Column | int = 0) -> Column:
    """Return the bucket of (rank + phase) / `total`. Integer arithmetic keeps boundaries exact."""
    return call_function(
        "div", rank * n_buckets + floor(lit(phase) * n_buckets), col("total")
    )


def _first_rank(bucket: Column, n_buckets: int, phase: Column | int = 0) -> Column:
    """Return the smallest rank that `_bucket_for_rank` maps to this bucket or a later one."""
    boundary = bucket * col("total") - floor(lit(phase) * n_buckets)
    return call_function("div", boundary + n_buckets - 1, lit(n_buckets))


def _with_range_offsets(
    counts: DataFrame, partition_by: list[str], order_by: str
) -> DataFrame:
    """Add each range's starting offset (`before`) and its window partition's row count (`total`).

    The window functions process one row per range, regardless of how many rows are being ranked.
    """
    window = Window.partitionBy(*partition_by)
    offset = F.sum("count").over(window.orderBy(order_by)) - col("count")
    range_offsets = counts.withColumns(
        {"before": offset, "total": F.sum("count").over(window)}
    )
    return materialize(range_offsets, "range-counts")


def _with_rank(
    df: DataFrame, offsets: DataFrame, keys: list[str], order_by: list
) -> DataFrame:
    """Add a zero-based `rank`. The window and join use the same keys, so they share one shuffle."""
    local_rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
    ranked = df.withColumn("in_range", local_rank).join(offsets, keys)
    return ranked.withColumn("rank", col("before") + col("in_range"))
