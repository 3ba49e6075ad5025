"""Language identification with a small byte-level convolutional network.

Each fixed-length window passes through a byte embedding, convolutions of several widths, global max
pooling and a softmax over languages. A text's prediction is the mean over all of its windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
)

from clickledger.llm.arrays import concat_ranges, to_struct_array
from clickledger.llm.texts import Texts, apply_text_udf
from clickledger.llm.training import Adam, balanced_sample

UNDETERMINED = "und"
WINDOW = 128

_PADDING = 256
_MIN_CROP_BYTES = 8
_WINDOW_BATCH_SIZE = 64


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN. Each matrix in `filters` has shape (width * embedding size, n_filters)."""

    languages: list[str]
    embeddings: np.ndarray
    filters: list[np.ndarray]
    thresholds: np.ndarray
    output: np.ndarray
    priors: np.ndarray

    @classmethod
    def untrained(
        cls,
        languages: list[str],
        widths: Sequence[int],
        n_filters: int,
        embedding_size: int,
        rng: np.random.Generator,
    ) -> "ByteNetwork":
        """Create a randomly initialized network with `n_filters` filters per kernel width."""

        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.standard_normal((fan_in, fan_out), np.float32) / fan_in**0.5

        n_features = len(widths) * n_filters
        return cls(
            languages,
            init_weights(embedding_size, _PADDING + 1).T.copy(),
            [init_weights(width * embedding_size, n_filters) for width in widths],
            np.zeros(n_features, np.float32),
            init_weights(n_features, len(languages)),
            np.zeros(len(languages), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        """Return all trainable parameters, in the same order as `gradients`."""
        return [
            self.embeddings,
            *self.filters,
            self.thresholds,
            self.output,
            self.priors,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each column of `windows`."""
        return self._classify(self._convolve(windows)[1])[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients. Max pooling backpropagates only to the argmax."""
        patches, feature_maps = self._convolve(windows)
        features, d_logits = self._classify(feature_maps)
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_pooled = d_logits @ self.output.T * (features > 0)
        batch_idx = np.arange(len(labels))[:, None]
        embedding_size = self.embeddings.shape[1]
        d_embeddings = np.zeros(self.embeddings.size, np.float32)
        d_filters = []
        d_pooled_by_width = np.hsplit(d_pooled, len(self.filters))
        for weights, feature_map, d_max in zip(
            self.filters, feature_maps, d_pooled_by_width, strict=True
        ):
            max_idx = feature_map.argmax(axis=0)
            d_filters.append(
                np.einsum(
                    "bfp,bf->pf", patches[max_idx, batch_idx, : len(weights)], d_max
                )
            )
            max_ngrams = _padded_ngrams(windows, len(weights) // embedding_size)[
                max_idx, batch_idx
            ]
            flat_idx = (
                max_ngrams[..., None] * embedding_size + np.arange(embedding_size)
            ).ravel()
            d_patches = (d_max[..., None] * weights.T).ravel()
            d_embeddings += np.bincount(flat_idx, d_patches, len(d_embeddings))
        d_embeddings = d_embeddings.reshape(-1, embedding_size)
        return [
            d_embeddings,
            *d_filters,
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def identify(self, texts: Texts) -> pa.Array:
        """Predict each text's most likely language and its probability, using the full text."""
        sizes = np.diff(texts.bounds)
        window_counts = -(-sizes // WINDOW)
        text_idx = np.repeat(np.arange(len(texts)), window_counts)
        offsets = concat_ranges(0, window_counts) * WINDOW
        weights = np.minimum(sizes[text_idx] - offsets, WINDOW) / sizes[text_idx]
        # Shift the last window back to fill it, but weight it only by its non-overlapping bytes.
        starts = texts.bounds[text_idx] + np.minimum(
            offsets, np.maximum(sizes - WINDOW, 0)[text_idx]
        )
        mean_probs = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_idx), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = _windows(texts.data, starts[batch], sizes[text_idx[batch]])
            np.add.at(
                mean_probs,
                text_idx[batch],
                self.probabilities(windows) * weights[batch, None],
            )
        language = pa.array(self.languages).take(mean_probs.argmax(axis=1))
        return to_struct_array(
            language=language, score=np.minimum(mean_probs.max(axis=1), 1)
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        max_width = max(map(len, self.filters)) // self.embeddings.shape[1]
        patches = self.embeddings.take(
            _padded_ngrams(windows, max_width), axis=0
        ).reshape(windows.size, -1)
        feature_maps = [
            patches[:, : len(weights)] @ weights for weights in self.filters
        ]
        patches, *feature_maps = (
            array.reshape(*windows.shape, -1) for array in (patches, *feature_maps)
        )
        return patches, feature_maps

    def _classify(
        self, feature_maps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        features = np.maximum(pooled + self.thresholds, 0)
        logits = features @ self.output + self.priors
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_classifier(
    docs: DataFrame,
    max_rows: int = 20_000,
    excerpt_bytes: int = 4 * WINDOW,
    widths: Sequence[int] = (2, 3, 5),
    n_filters: int = 32,
    embedding_size: int = 8,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier on documents with a non-null `lang` and at least one letter in `text`.

    Samples up to `max_rows` documents, balanced by language, and takes `excerpt_bytes` from a
    random offset in each. This caps the data collected to the driver at 10 MB by default. Each step
    trains on new random crops, some of them short. With no eligible rows, the network's only class
    is `UNDETERMINED`.
    """
    text = col("text").cast("binary")
    n_offsets = greatest(length(text) - excerpt_bytes + 1, lit(1))
    excerpt = substring(
        text, pmod(F.hash(lit(seed), text), n_offsets) + 1, excerpt_bytes
    )
    examples_df = docs.filter(isnotnull("lang") & _has_letter(col("text"))).select(
        "doc_id", col("lang").alias("label"), excerpt.alias("excerpt")
    )
    sample = balanced_sample(examples_df, max_rows, seed).toArrow()
    excerpts = Texts.of(sample["excerpt"].combine_chunks())
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(
        languages.tolist() or [UNDETERMINED], widths, n_filters, embedding_size, rng
    )
    if len(languages) > 1:
        optimiser = Adam(network.parameters(), 0.02, steps)
        sampling_probs = 1 / (len(languages) * np.bincount(labels))[labels]
        for batch_idx in rng.choice(
            len(labels), (steps, _WINDOW_BATCH_SIZE), p=sampling_probs
        ):
            optimiser.step(
                network.gradients(
                    _random_crops(excerpts, batch_idx, rng), labels[batch_idx]
                )
            )
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Predict each document's language from its text alone, without a shuffle.

    Returns `doc_id`, `lang_pred`, its probability `score` and the input row as `doc`. Text that is
    null or has no letters is `UNDETERMINED` with a score of 0, and long text is not truncated. Ties
    are broken alphabetically by language. Rows with a null id and duplicate rows are processed
    normally, and empty input returns no rows.
    """
    prediction = apply_text_udf(
        col("text"), network.identify, "language string, score double"
    )
    is_identified = _has_letter(col("doc.text")) & (
        col("found.language") != UNDETERMINED
    )
    return docs.select(struct("*").alias("doc"), prediction.alias("found")).select(
        "doc.doc_id",
        when(is_identified, col("found.language"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(is_identified, col("found.score")).otherwise(0.0).alias("score"),
        "doc",
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _windows(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Extract one column of `WINDOW` bytes per start offset, padding positions beyond its size."""
    offsets = np.arange(WINDOW)[:, None]
    return np.where(
        offsets < sizes, data.take(starts + offsets, mode="clip"), np.int64(_PADDING)
    )


def _padded_ngrams(windows: np.ndarray, width: int) -> np.ndarray:
    """Return the `width`-byte n-gram at each position of each window, padding at the end."""
    padded = np.vstack([windows, np.full((width - 1, windows.shape[1]), _PADDING)])
    return np.lib.stride_tricks.sliding_window_view(padded, width, axis=0)


def _random_crops(
    excerpts: Texts, batch_idx: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    excerpt_sizes = np.diff(excerpts.bounds)[batch_idx]
    target_sizes = np.minimum(
        rng.integers(_MIN_CROP_BYTES, 2 * WINDOW, len(batch_idx)), WINDOW
    )
    crop_sizes = np.minimum(target_sizes, excerpt_sizes)
    starts = excerpts.bounds[batch_idx] + rng.integers(excerpt_sizes - crop_sizes + 1)
    return _windows(excerpts.data, starts, crop_sizes)
