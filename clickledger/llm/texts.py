"""Text batches stored as one contiguous byte array, for vectorized rather than per-row processing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from clickledger.llm.arrays import (
    to_binary_array,
    bounds_from_sizes,
    from_binary_array,
    cut_out,
    chunk_slices,
    concat_ranges,
)

# Size limits for an Arrow batch sent to a Python worker, and for each chunk of text that is then
# expanded into arrays. A document over the limit is processed on its own and never split.
BATCH_BYTES = 4 * 1024**2
CHUNK_BYTES = 1024**2

SPACE = ord(" ")

_IS_ASCII_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, each followed by one space.

    Word i is `data[offsets[i]:offsets[i + 1]]`; text j has the words `bounds[j]:bounds[j + 1]`.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as an Arrow array, including their trailing spaces."""
        return to_binary_array(self.data, self.offsets)

    def window_counts(self, width: int) -> np.ndarray:
        """Count the sliding windows of `width` words in each text."""
        return np.maximum(np.diff(self.bounds) - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that lies within one text."""
        return concat_ranges(self.bounds[:-1], self.window_counts(width))


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts; text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty."""
        return cls(*from_binary_array(column))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return cut_out(self.data.tobytes(), self.bounds[:-1], self.bounds[1:])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points and their byte bounds in `data`. Requires valid UTF-8."""
        code_points = np.frombuffer(str(self.data, "utf-8").encode("utf-32-le"), "<u4")
        return code_points, np.flatnonzero(np.append(~is_continuation(self.data), True))

    def words(self) -> Words:
        """Split the texts on ASCII whitespace, without normalization."""
        return self._runs(~is_white_space(self.data))

    def terms(self) -> Words:
        """Tokenize into lowercase runs of letters, marks and digits. Requires valid UTF-8."""
        lower = self.of(
            pc.utf8_lower(
                to_binary_array(self.data, self.bounds).view(pa.large_string())
            )
        )
        in_word = _IS_ASCII_ALPHANUMERIC.take(lower.data)
        is_multibyte = lower.data >= 0x80
        multibyte_data = lower.data[is_multibyte]
        code_points, bounds = Texts(
            multibyte_data, np.array([0, len(multibyte_data)])
        ).characters()
        classes = classify_code_points(
            code_points, partial(pc.match_substring_regex, pattern=r"[\pL\pM\pN]")
        )
        in_word[is_multibyte] = np.repeat(classes == 0, np.diff(bounds))
        return lower._runs(in_word)

    def _runs(self, in_word: np.ndarray) -> Words:
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        offsets = bounds_from_sizes(ends - starts + 1)
        is_content = np.ones(offsets[-1], bool)
        is_content[offsets[1:] - 1] = False
        data = np.full(offsets[-1], SPACE, np.uint8)
        data[is_content] = self.data[in_word]
        return Words(data, offsets, np.searchsorted(starts, self.bounds))


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def classify_code_points(
    code_points: np.ndarray, *predicates: Callable[[pa.Array], pa.Array]
) -> np.ndarray:
    """Return the index of each code point's first matching predicate, or `len(predicates)` if none.

    Predicates are evaluated once per distinct character.
    """
    is_present = np.zeros(code_points.max(initial=0) + 1, bool)
    is_present[code_points] = True
    characters = pa.array(
        [chr(code_point) for code_point in np.flatnonzero(is_present)], pa.string()
    )
    matches = [
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    classes = np.zeros(len(is_present), np.uint8)
    classes[is_present] = np.select(matches, range(len(predicates)), len(predicates))
    return classes.take(code_points)


def text_chunk_slices(
    column: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a column into slices of at most `max_bytes`; a longer text gets its own slice."""
    return chunk_slices(pc.binary_length(column).fill_null(0).to_numpy(), max_bytes)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes for long texts, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def apply_text_udf(
    text: Column, func: Callable[[Texts], pa.Array], result_type: str
) -> Column:
    """Apply `func` to the bytes of `text` as an Arrow UDF, one chunk of rows at a time."""
    limit_arrow_batch_bytes(SparkSession.active())

    @arrow_udf(result_type)
    def text_udf(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(Texts.of(column[rows])) for rows in text_chunk_slices(column)]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return text_udf.asNondeterministic()(text.cast("binary"))
