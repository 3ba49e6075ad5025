"""Near-duplicate detection: link documents by the Hamming distance of their SimHash fingerprints.

A single BK-tree over the corpus would not scale, because each query visits a fixed fraction of it.
Instead, distinct fingerprints are sharded by several bit masks, chosen so that any pair within the
radius shares a shard. Each shard has its own trees, which are queried only by its own members.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from clickledger.llm.arrays import (
    to_binary_array,
    from_binary_array,
    cut_out,
    segment_ids,
    concat_ranges,
)
from clickledger.llm.bk_trees import NODE_DTYPE, build_trees, search_trees
from clickledger.llm.components import connected_components
from clickledger.llm.corpus import (
    IDENTITY_COLUMNS,
    as_documents,
    with_document_identity,
    top_rows_condition,
    join_salted_aggregates,
    with_salt,
    materialize,
    aggregate_salted,
)
from clickledger.llm.texts import Texts, limit_arrow_batch_bytes, apply_text_udf
from clickledger.operators.lookup import broadcast_if_small

BITS = 64
HASH_SEED = 42

_MEAN_SHARD_SIZE = 256
_MAX_SHARD_MASKS = 128


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text as a signed long.

    Shingles are sliding windows of `shingle_words` words, ASCII-lowercased and joined by spaces,
    including duplicates; a shorter text is a single shingle. A bit is 1 if it is set in the XXH64
    of more than half of the shingles. Null texts and texts without words have fingerprint 0.
    """
    return apply_text_udf(text, partial(_compute_fingerprints, shingle_words), "long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance `radius`.

    Returns `doc_id`, `fingerprint`, `component_id` (the smallest `doc_id` in the cluster),
    `is_first` (true for that document) and the `IDENTITY_COLUMNS`. No matches are missed, and exact
    duplicates are never expanded into pairs. Null and empty texts have fingerprint 0 and are
    matched normally; long texts are not truncated. Null IDs sort last, so `component_id` is null
    only if every ID in the cluster is null. Duplicate rows get the same result. Other columns are
    ignored, and empty input returns no rows.
    """
    fingerprints = with_document_identity(docs).select(
        *IDENTITY_COLUMNS,
        "doc.doc_id",
        fingerprint(col("doc.text"), shingle_words).alias("fingerprint"),
    )
    fingerprints = with_salt(
        materialize(fingerprints, "fingerprints"), *IDENTITY_COLUMNS
    )
    doc_key = struct(*IDENTITY_COLUMNS, "doc_id")
    distinct = materialize(
        aggregate_salted(fingerprints, ["fingerprint"], first=F.min(doc_key)),
        "distinct-prints",
    )
    labels = connected_components(
        find_similarity_edges(distinct.select("fingerprint"), radius)
    )
    labelled = distinct.drop("salts").join(
        labels.toDF("fingerprint", "label"), "fingerprint"
    )
    labelled = with_salt(materialize(labelled, "linked-prints"), "fingerprint")
    canonical_docs = join_salted_aggregates(
        labelled,
        aggregate_salted(labelled, ["label"], leader=F.min("first")),
        ["label"],
    )
    clusters = distinct.join(
        canonical_docs.select("fingerprint", "leader"), "fingerprint", "left"
    )
    canonical_key = coalesce("leader", "first")
    return join_salted_aggregates(fingerprints, clusters, ["fingerprint"]).select(
        "doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == doc_key).alias("is_first"),
        *IDENTITY_COLUMNS,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep only the earliest row of each `near_duplicates` cluster, preserving all columns."""
    canonical_keys = (
        near_duplicates(docs, shingle_words, radius)
        .filter("is_first")
        .select(*IDENTITY_COLUMNS)
    )
    canonical_docs = with_document_identity(docs).join(
        materialize(canonical_keys, "group-leaders"), IDENTITY_COLUMNS, "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*IDENTITY_COLUMNS).orderBy("tag")
    )
    return as_documents(
        canonical_docs.withColumn("repeat", row_number).filter("repeat = 1")
    )


def find_similarity_edges(
    fingerprints: DataFrame,
    radius: int,
    tree_size: int = 4096,
    broadcast_bytes: int = 2 * 1024**2,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `radius`.

    Expects distinct fingerprints. Shards with more than `tree_size` members are split into several
    trees, each queried by its own members and those of later trees, so no task holds a whole shard.
    The largest trees receive the most queries and are broadcast, up to `broadcast_bytes`. The rest
    use a shuffle join, since the whole corpus's fingerprints must not pass through one machine.
    """
    limit_arrow_batch_bytes(fingerprints.sparkSession)
    masks = shard_masks(fingerprints.count(), radius)
    shard_keys = (
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    members = fingerprints.select(
        "fingerprint", explode(array(*shard_keys)).alias("shard")
    )
    skewed_shards = members.groupBy("shard").agg(
        ceil(count("*") / tree_size).alias("n_trees")
    )
    skewed_shards = materialize(skewed_shards.filter("n_trees > 1"), "crowded-shards")
    tree_index = pmod(xxhash64("fingerprint"), "n_trees")
    trees = materialize(
        members.join(broadcast_if_small(skewed_shards), "shard", "left")
        .fillna(1, ["n_trees"])
        .groupBy("shard", "n_trees", tree_index.alias("part"))
        .agg(sort_array(collect_set("fingerprint")).alias("members"))
        .filter("size(members) > 1 OR n_trees > 1")
        .mapInArrow(
            _build_tree_batches, "shard long, n_trees long, part long, tree binary"
        ),
        "shard-trees",
    )
    searches = plan_tree_searches(trees, broadcast_bytes)
    edges = searches.mapInArrow(partial(_spanning_edges, radius), "a long, b long")
    # A retried task may emit different edges, so materialize to keep shuffles from mixing attempts.
    return materialize(edges, "near-links")


def plan_tree_searches(trees: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Pair each `tree` with `queries` from its own part and every later part of the same shard."""
    queries = trees.select(
        "shard", col("part").alias("own"), col("tree").alias("queries")
    )
    tree_bytes = octet_length("tree")
    is_large = top_rows_condition(trees, tree_bytes, tree_bytes, broadcast_bytes)
    broadcast_pairs = queries.hint("rebalance").join(
        broadcast(trees.filter(is_large)), "shard"
    )
    # Include both parts in the join key, or one task would get every search in a shard.
    tree_parts = sequence(lit(0), "own")
    query_parts = sequence("part", col("n_trees") - 1)
    replicated_trees = (
        trees.filter(~is_large).withColumn("own", explode(query_parts)).hint("merge")
    )
    shuffle_pairs = queries.withColumn("part", explode(tree_parts)).join(
        replicated_trees, ["shard", "part", "own"]
    )
    return (
        broadcast_pairs.filter("part <= own")
        .unionByName(shuffle_pairs)
        .select("queries", "tree")
    )


def shard_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match under at least one.

    When split into `radius + k` blocks, such a pair has at least k identical blocks. Larger inputs
    use a larger k, which produces more masks with more bits each and keeps the shards small.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    k = 1
    while (
        n_fingerprints > _MEAN_SHARD_SIZE * 2 ** (BITS * k / (radius + k))
        and math.comb(radius + k + 1, radius) <= _MAX_SHARD_MASKS
    ):
        k += 1
    bits = np.left_shift(1, np.arange(BITS, dtype=np.int64))
    block_masks = [int(block.sum()) for block in np.array_split(bits, radius + k)]
    return [sum(subset) for subset in combinations(block_masks, k)]


def _compute_fingerprints(shingle_words: int, texts: Texts) -> pa.Array:
    words = texts.words()
    shingle_counts = np.maximum(
        words.window_counts(shingle_words), np.diff(words.bounds) > 0
    )
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    doc_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    ends = np.minimum(starts + shingle_words, words.bounds[doc_indices + 1])
    shingles = cut_out(
        words.data.tobytes().lower(), words.offsets[starts], words.offsets[ends] - 1
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    # Building per-document byte histograms first takes an eighth of the work of counting bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view("<i8")
    )


def _build_tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"]
        bounds = (
            members.offsets.to_numpy().astype(np.int64) - members.offsets[0].as_py()
        )
        nodes = build_trees(members.flatten().to_numpy().view(np.uint64), bounds)
        trees = to_binary_array(
            nodes.view(np.uint8), bounds * NODE_DTYPE.itemsize
        ).cast(pa.binary())
        yield batch.drop_columns("members").append_column("tree", trees)


def _spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search the trees, merging matches with union-find to emit at most one edge per node."""
    for batch in batches:
        nodes, bounds = from_binary_array(batch["tree"], NODE_DTYPE)
        queries, query_bounds = from_binary_array(batch["queries"], NODE_DTYPE)
        queries = queries["fingerprint"].copy()
        fingerprints, vertex_ids = np.unique(
            np.append(queries, nodes["fingerprint"]), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        for query, node in search_trees(
            nodes, bounds, queries, segment_ids(query_bounds), radius
        ):
            roots = _union_roots(
                roots, vertex_ids[query], vertex_ids[len(queries) + node]
            )
        is_child = roots != np.arange(len(fingerprints))
        fingerprints = fingerprints.view(np.int64)
        yield pa.record_batch(
            {"a": fingerprints[is_child], "b": fingerprints[roots[is_child]]}
        )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
