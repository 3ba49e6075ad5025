"""Front-code sorted runs of strings for the shuffle, and k-way merge them with a loser tree.

The merge follows Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from clickledger.llm.arrays import bounds_from_sizes, cut_out, segment_ids

_COUNT_BYTES = 4
_LENGTHS_DTYPE = np.dtype([("common", "<i4"), ("size", "<i4")])


@dataclass(frozen=True)
class MergedRun:
    """Each string's common prefix length with its predecessor, size and payload, in sort order."""

    common: np.ndarray
    sizes: np.ndarray
    payloads: np.ndarray


def encode_run(strings: Sequence[bytes], payloads: np.ndarray) -> bytes:
    """Front-code and compress sorted strings, omitting prefixes shared with the previous string."""
    lcp = list(map(common_prefix, [b"", *strings], strings))
    lengths = np.array(list(zip(lcp, map(len, strings), strict=True)), _LENGTHS_DTYPE)
    suffixes = [
        string[prefix_length:]
        for string, prefix_length in zip(strings, lcp, strict=True)
    ]
    header = len(strings).to_bytes(_COUNT_BYTES)
    return zstandard.compress(
        b"".join([header, lengths.tobytes(), payloads.tobytes(), *suffixes]), 1
    )


def merge_runs(runs: Sequence[bytes], payload: np.dtype) -> MergedRun:
    """Merge non-empty front-coded runs without reconstructing the full strings."""
    decoded_runs = [_decode_run(run, payload) for run in runs]
    lengths, payloads, suffixes = (
        np.concatenate(column) for column in zip(*decoded_runs, strict=True)
    )
    suffix_bounds = bounds_from_sizes(lengths["size"] - lengths["common"])
    order, lcp = _loser_tree_merge(
        lengths["common"].tolist(),
        list(cut_out(suffixes.tobytes(), suffix_bounds[:-1], suffix_bounds[1:])),
        bounds_from_sizes([len(decoded_run[0]) for decoded_run in decoded_runs]),
    )
    return MergedRun(lcp[order], lengths["size"][order], payloads[order])


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length in bytes of the longest common prefix (LCP) of two strings."""
    for i, (a, b) in enumerate(zip(one, other, strict=False)):
        if a != b:
            return i
    return min(len(one), len(other))


def _decode_run(
    run: bytes, payload: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = zstandard.decompress(run)
    count = int.from_bytes(raw[:_COUNT_BYTES])
    lengths = np.frombuffer(raw, _LENGTHS_DTYPE, count, _COUNT_BYTES)
    payloads = np.frombuffer(raw, payload, count, _COUNT_BYTES + lengths.nbytes)
    suffixes = np.frombuffer(raw, np.uint8)[
        _COUNT_BYTES + lengths.nbytes + payloads.nbytes :
    ]
    return lengths, payloads, suffixes


def _loser_tree_merge(
    lcp: list[int], suffixes: list[bytes], bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged order of front-coded runs and each string's LCP with its new predecessor.

    Each tree node stores the loser of its comparison, front-coded against the winner. All strings
    on the last winner's path are therefore coded against that winner. Of two such strings, the one
    with the longer common prefix is smaller, so no bytes need to be read. If the prefix lengths are
    equal, only the suffixes are compared, and the matching bytes are trimmed from the loser's.
    """
    n_runs, sentinel = len(bounds) - 1, len(suffixes)
    lcp.append(-1)
    successors = np.arange(1, sentinel + 1)
    successors[bounds[1:] - 1] = sentinel
    successors = successors.tolist()
    parents = ((segment_ids(bounds) + n_runs) // 2).tolist()

    def compare_and_trim(left: int, right: int) -> tuple[int, int]:
        if lcp[left] != lcp[right] or left == sentinel:
            return (left, right) if lcp[left] > lcp[right] else (right, left)
        n_matched = common_prefix(suffixes[left], suffixes[right])
        if (
            suffixes[right][n_matched : n_matched + 1]
            < suffixes[left][n_matched : n_matched + 1]
        ):
            left, right = right, left
        lcp[right] += n_matched
        suffixes[right] = suffixes[right][n_matched:]
        return left, right

    winners = [sentinel] * n_runs + bounds[:-1].tolist()
    losers = [sentinel] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = compare_and_trim(
            winners[2 * node], winners[2 * node + 1]
        )
    order, winner = [], winners[1]
    while winner != sentinel:
        order.append(winner)
        node, winner = parents[winner], successors[winner]
        while node:
            if lcp[winner] <= lcp[losers[node]]:
                winner, losers[node] = compare_and_trim(winner, losers[node])
            node //= 2
    return np.array(order), np.array(lcp)
