"""Toxicity scores from a factorization machine (Rendle, 2010) over hashed terms.

Every term has a linear weight and a latent vector, and each pair of terms in a text contributes the
dot product of their vectors. This captures interactions that a linear model cannot, such as an
insult and the name of a group being toxic together although neither is toxic alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    log,
    make_valid_utf8,
    struct,
    when,
    zeroifnull,
)

from clickledger.llm.arrays import (
    GOLDEN_RATIO_64,
    bounds_from_sizes,
    hash_strings,
    to_list_array,
    segment_ids,
    concat_ranges,
    run_bounds,
    to_struct_array,
)
from clickledger.llm.corpus import materialize
from clickledger.llm.texts import (
    SPACE,
    Texts,
    limit_arrow_batch_bytes,
    apply_text_udf,
    text_chunk_slices,
)
from clickledger.llm.training import Adam, balanced_sample

# A word's terms are the word itself and its prefixes of these lengths, shared with its rare forms.
STEM_LENGTHS = (3, 4, 5, 6, 7)

# G-test critical value, exceeded by chance for about one term in 5,000.
_SIGNIFICANCE_THRESHOLD = 14.0
# L2 penalties on weights and factors. Frequent terms could jointly overfit any labels, so the
# last penalty is added to both in proportion to a term's document frequency.
_WEIGHT_PENALTY = 0.1
_FACTOR_PENALTY = 3.0
_COMMON_PENALTY = 30.0
_COMMON_TERMS = 64
_TEXTS_PER_STEP = 256


@dataclass(frozen=True)
class TermCounts:
    """A CSR document-term matrix: row i is `terms` and `counts` at `bounds[i]:bounds[i + 1]`."""

    terms: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def rows(self, indices: np.ndarray) -> "TermCounts":
        """Return the submatrix of the rows at `indices`."""
        sizes = np.diff(self.bounds)[indices]
        entries = concat_ranges(self.bounds[indices], sizes)
        return TermCounts(
            self.terms[entries], self.counts[entries], bounds_from_sizes(sizes)
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a bias, plus a weight and latent factors for each term in `hashes`."""

    hashes: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: Texts) -> pa.Array:
        """Predict the probability that each text is toxic."""
        return pa.array(self._forward(count_terms(self.hashes, texts))[0])

    def gradients(self, matrix: TermCounts, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean log loss with respect to bias, weights and factors."""
        scores, values, vectors, sums = self._forward(matrix)
        errors = (scores - labels) / len(labels)
        text_ids = segment_ids(matrix.bounds)
        entry_grads = errors[text_ids] * values
        n_terms = len(self.hashes)
        return [
            errors.sum(),
            np.bincount(matrix.terms, entry_grads, n_terms).astype(float),
            _sum_rows(
                matrix.terms, entry_grads[:, None] * (sums[text_ids] - vectors), n_terms
            ),
        ]

    def _forward(self, matrix: TermCounts) -> tuple[np.ndarray, ...]:
        """Run the forward pass, computing interactions as (square of sum - sum of squares) / 2."""
        text_ids = segment_ids(matrix.bounds)
        n_texts = len(matrix.bounds) - 1
        # Saturate term frequencies so that repeats in a long text do not dominate the score.
        values = 2 * matrix.counts / (matrix.counts + 1)
        vectors = self.factors[matrix.terms] * values[:, None]
        sums = _sum_rows(text_ids, vectors, n_texts)
        term_scores = self.weights[matrix.terms] * values - (vectors**2).sum(axis=1) / 2
        logits = (
            self.bias
            + np.bincount(text_ids, term_scores, n_texts)
            + (sums**2).sum(axis=1) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, values, vectors, sums


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = 2048,
    rank: int = 4,
    steps: int = 500,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a model to the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    At most `max_rows` labelled documents are sampled, balanced by label and reweighted to the
    original distribution. Spark counts their terms and selects `max_terms`: the most frequent ones,
    as context, and the most discriminative. Only the counts of these terms are collected to the
    driver, at most `max_rows` x `max_terms` values.

    Null ids and labels are dropped, and texts are deduplicated. Conflicting labels for an id or
    text resolve to toxic. With no labelled documents, every score is 0.5.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    valid_labels = labels.filter(
        isnotnull("doc_id") & col("toxic").cast("int").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("label")
    )
    sampled_labels = broadcast(balanced_sample(valid_labels, max_rows, seed))
    sample = materialize(
        docs.select("doc_id", make_valid_utf8("text").alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(
            F.max(struct("label", "weight")).alias("mark"), F.min("draw").alias("draw")
        )
        .select("text", "mark.*", "draw"),
        "toxicity-sample",
    )
    hashes = _select_terms(sample, max_terms)
    features = apply_text_udf(
        col("text"),
        partial(_sparse_term_counts, hashes),
        "array<struct<term: int, count: int>>",
    )
    train_data = sample.select("label", "weight", "draw", features.alias("cells"))
    train_data = train_data.orderBy("draw", "cells").limit(max_rows).toArrow()
    features = train_data["cells"].combine_chunks()
    terms, counts = (field.to_numpy() for field in features.flatten().flatten())
    matrix = TermCounts(
        terms, counts, bounds_from_sizes(features.value_lengths().to_numpy())
    )
    targets = train_data["label"].to_numpy()
    weights = train_data["weight"].to_numpy()

    rng = np.random.default_rng(seed)
    prior_log_odds = np.log((weights @ targets + 0.5) / (weights @ (1 - targets) + 0.5))
    factors = rng.normal(0, 0.02, (len(hashes), rank))
    model = FactorizationMachine(
        hashes, np.array([prior_log_odds]), np.zeros(len(hashes)), factors
    )
    if len(targets):
        batches = rng.choice(
            len(targets), (steps, _TEXTS_PER_STEP), p=weights / weights.sum()
        )
        _run_gradient_descent(model, matrix, targets, batches)
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Score every text from 0 to 1, using only the text and without a shuffle.

    Returns `doc_id`, `score` and the input row as `doc`. Null or empty texts get the bias-only
    score, and long texts are not truncated. Null ids and duplicate rows are scored like any other
    row, and empty input returns no rows.
    """
    score = apply_text_udf(make_valid_utf8("text"), model.score, "double")
    return docs.select("doc_id", score.alias("score"), struct("*").alias("doc"))


def count_terms(hashes: np.ndarray, texts: Texts) -> TermCounts:
    """Count the occurrences of each term in `hashes` per text."""
    text_ids, word_ids, word_terms = _hash_terms(texts)
    vocab_indices = (
        pc.index_in(word_terms.ravel(), pa.array(hashes)).fill_null(-1).to_numpy()
    )
    vocab_indices = vocab_indices.reshape(word_terms.shape)
    in_vocab = (vocab_indices.max(axis=1) >= 0)[word_ids]
    terms = vocab_indices[word_ids[in_vocab]]
    pairs, counts = np.unique(
        (text_ids[in_vocab, None] * 2**32 + terms)[terms >= 0], return_counts=True
    )
    text_ids, terms = np.divmod(pairs, 2**32)
    return TermCounts(
        terms, counts, np.searchsorted(text_ids, np.arange(len(texts) + 1))
    )


def _run_gradient_descent(
    model: FactorizationMachine,
    matrix: TermCounts,
    labels: np.ndarray,
    batches: np.ndarray,
) -> None:
    optimizer = Adam([model.bias, model.weights, model.factors], 0.05, len(batches))
    frequency_penalty = (
        _COMMON_PENALTY
        * np.bincount(matrix.terms, minlength=len(model.hashes))
        / len(labels)
    )
    for batch in batches:
        bias_grad, weight_grad, factor_grad = model.gradients(
            matrix.rows(batch), labels[batch]
        )
        weight_grad += (
            (_WEIGHT_PENALTY + frequency_penalty) / len(labels) * model.weights
        )
        factor_grad += (
            (_FACTOR_PENALTY + frequency_penalty[:, None]) / len(labels) * model.factors
        )
        optimizer.step([bias_grad, weight_grad, factor_grad])


def _hash_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's text index and word index, and a row of term hashes per distinct word.

    Stem lengths that exceed the word's length get the sentinel hash 0, meaning no term.
    """
    terms = texts.terms()
    encoded = terms.strings().dictionary_encode()
    words = Texts.of(encoded.dictionary)
    code_points, _ = words.characters()
    bounds = np.append(0, np.flatnonzero(code_points == SPACE) + 1)
    columns = [hash_strings(words)]
    stems = np.zeros(len(words), np.uint64)
    for length in range(1, max(STEM_LENGTHS) + 1):
        stems = (
            stems
            ^ stems >> 32
            ^ code_points.take(bounds[:-1] + length - 1, mode="clip")
        ) * GOLDEN_RATIO_64
        if length in STEM_LENGTHS:
            columns.append(stems * (np.diff(bounds) > length))
    return (
        segment_ids(terms.bounds),
        encoded.indices.to_numpy(),
        np.stack(columns, 1).view(np.int64),
    )


def _select_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Return the hashes of the most frequent terms, then of the most discriminative by G-test."""
    total_docs, toxic_docs = sample.agg(count("*"), zeroifnull(F.sum("label"))).first()
    counts = materialize(
        sample.mapInArrow(_document_counts, "term long, n long, n_toxic long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .filter("n > 1 AND term != 0"),
        "term-counts",
    )
    n, n_toxic = col("n"), col("n_toxic")
    g_statistic = 2 * (
        _log_likelihood(n_toxic, n)
        + _log_likelihood(toxic_docs - n_toxic, total_docs - n)
        - _log_likelihood(lit(toxic_docs), lit(total_docs))
    )
    frequent = counts.orderBy(n.desc(), "term").limit(min(_COMMON_TERMS, max_terms))
    significant = (
        counts.filter(g_statistic > _SIGNIFICANCE_THRESHOLD)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    terms = dict.fromkeys(
        row.term for df in (frequent, significant) for row in df.collect()
    )
    return np.array(list(terms)[:max_terms], np.int64)


def _log_likelihood(successes: Column, trials: Column) -> Column:
    summands = (
        when(k > 0, k * log(k / trials)).otherwise(0)
        for k in (successes, trials - successes)
    )
    return next(summands) + next(summands)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per chunk, overall and among toxic texts."""
    for batch in batches:
        for rows in text_chunk_slices(batch["text"]):
            labels = batch["label"][rows].to_numpy()
            text_ids, word_ids, word_terms = _hash_terms(Texts.of(batch["text"][rows]))
            unique_hashes, codes = np.unique(word_terms, return_inverse=True)
            pairs = np.sort(
                codes.reshape(word_terms.shape)[word_ids] * 2**32 + text_ids[:, None],
                None,
            )
            terms, text_ids = np.divmod(pairs[run_bounds(pairs)[:-1]], 2**32)
            n_toxic = np.bincount(
                terms[labels[text_ids] == 1], minlength=len(unique_hashes)
            )
            yield pa.record_batch(
                {"term": unique_hashes, "n": np.bincount(terms), "n_toxic": n_toxic}
            )


def _sparse_term_counts(hashes: np.ndarray, texts: Texts) -> pa.Array:
    matrix = count_terms(hashes, texts)
    entries = to_struct_array(
        term=matrix.terms.astype(np.int32), count=matrix.counts.astype(np.int32)
    )
    return to_list_array(entries, matrix.bounds)


def _sum_rows(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    sums = np.zeros((n_groups, rows.shape[1]))
    for column in range(rows.shape[1]):
        sums[:, column] = np.bincount(groups, rows[:, column], n_groups)
    return sums
