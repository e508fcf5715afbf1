"""Text quality classifier: an SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as the set of its word and word-shape n-grams. Each binary feature is
scaled by its log-count ratio between the classes, and a linear hinge-loss model is fitted to the
result by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm import arrays
from almoner.llm.frames import hash_uniform, select_texts_with_id, workspace
from almoner.llm.sparse import SparseRows, count_ngrams, document_frequencies
from almoner.sources.scratch import materialize

FEATURE_BITS = 18
WORD_NGRAM, SHAPE_NGRAM = 2, 4
# A margin of +1 maps to a score of 0.98, and a margin of -1 to 0.02.
LOG_ODDS_PER_MARGIN = 4.0
DEFAULT_ACCEPT_THRESHOLD = 0.3
SOLVER_BYTES_PER_TASK = 12 << 20


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Score text from 0 (worst) to 1 (best). Null, empty and blank texts use only the bias."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            batches = arrays.slice_text_batches([pa.record_batch({"text": texts})])
            scaled = (
                _scale_features(_extract_ngrams(batch["text"]), self.ratios)
                for batch in batches
            )
            margins = (
                np.concatenate([[], *(rows.dot(self.weights) for rows in scaled)])
                + self.bias
            )
            return pa.array(0.5 + 0.5 * np.tanh(LOG_ODDS_PER_MARGIN * margins / 2))

        return quality_score(text)

    def accepted(
        self, documents: DataFrame, threshold: float = DEFAULT_ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Filter to rows whose `text` scores at least `threshold`, leaving them unchanged."""
        return documents.where(self.score() >= threshold)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_labels: int = 1_000_000,
    max_solver_bytes: int = 96 << 20,
) -> QualityModel:
    """Train on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Log-count ratios are computed from up to `max_labels` documents. The weights are fitted on a
    subsample of those with about `max_solver_bytes` of text. Both samples are selected by hashing
    the id. If the subsample is too large for one task, it is partitioned across several tasks and
    their weights are averaged.

    Other label values, null ids and ids with conflicting labels are ignored. Duplicate documents
    are counted each time. With no labels every score is 0.5, and with only one class every text
    is assigned to that class.
    """
    with workspace(documents.sparkSession):
        sampled_labels = materialize(
            labels.where(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
            .where(F.col("label").isin(0, 1))
            .orderBy(F.xxhash64(F.lit("labels"), "doc_id"))
            .limit(max_labels)
        )
        examples = select_texts_with_id(documents).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        ratios = _log_count_ratios(examples)
        # Add a fixed per-example overhead, since even very short texts take up memory.
        total_bytes = examples.agg(F.sum(F.octet_length("text") + 200)).first()[0] or 1
        sample = examples.where(hash_uniform("doc_id") < max_solver_bytes / total_bytes)
        n_tasks = math.ceil(min(total_bytes, max_solver_bytes) / SOLVER_BYTES_PER_TASK)
        solutions = (
            sample.mapInArrow(
                _extract_binary_features,
                "doc_id long, label double, features array<int>",
            )
            .withColumn("task", F.pmod(F.hash("doc_id"), F.lit(n_tasks)))
            .repartitionById(n_tasks, "task")
            .groupBy("task")
            .applyInArrow(
                lambda group: _fit_weights(group, ratios, cost),
                "weights binary, bias double",
            )
            .collect()
        )
    weights, bias = np.zeros_like(ratios), 0.0
    for solution in sorted(solutions):
        weights += np.frombuffer(solution.weights, np.float32) / len(solutions)
        bias += solution.bias / len(solutions)
    return QualityModel(ratios, weights, bias)


def _fit_weights(examples: pa.Table, ratios: np.ndarray, cost: float) -> pa.Table:
    examples = examples.sort_by("doc_id")
    features, offsets = arrays.list_view(examples["features"])
    rows = _scale_features(
        SparseRows(offsets, features, np.ones(len(features), bool)), ratios
    )
    weights, bias = fit_linear_svm(rows, 2 * examples["label"].to_numpy() - 1, cost)
    return pa.table({"weights": [weights.tobytes()], "bias": [bias]})


def fit_linear_svm(
    rows: SparseRows,
    signed_labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias."""
    examples = list(rows)
    duals = [0.0] * len(signed_labels)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(examples)):
            features, values = examples[i]
            gradient = signed_labels[i] * (weights.take(features) @ values + bias) - 1
            if (gradient < 0 and duals[i] < cost) or (gradient > 0 and duals[i] > 0):
                max_violation = max(max_violation, abs(gradient))
                new_dual = min(
                    max(duals[i] - gradient / (values @ values + 1), 0.0), cost
                )
                step = float((new_dual - duals[i]) * signed_labels[i])
                weights[features] += step * values
                bias, duals[i] = bias + step, new_dual
        if max_violation < tolerance:
            break
    return weights, bias


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    def index_features_by_class(rows: pa.RecordBatch) -> np.ndarray:
        ngrams = _extract_ngrams(rows["text"])
        is_positive = np.repeat(rows["label"].to_numpy() == 1, np.diff(ngrams.offsets))
        return 2 * ngrams.features + is_positive

    counts = document_frequencies(
        examples, index_features_by_class, 2 << FEATURE_BITS
    ).reshape(-1, 2)
    totals = counts.sum(axis=0) + 1
    # Smooth in proportion to the class sizes so that an unseen n-gram gets zero weight.
    negative_freq, positive_freq = (counts / totals + 1 / totals.min()).T
    return np.log(positive_freq / negative_freq).astype(np.float32)


def _scale_features(ngrams: SparseRows, ratios: np.ndarray) -> SparseRows:
    return ngrams.unit(ratios.take(ngrams.features))


def _extract_binary_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        ngrams = _extract_ngrams(batch["text"])
        features = arrays.to_list_array(ngrams.features, ngrams.offsets)
        yield batch.select(["doc_id", "label"]).append_column("features", features)


def _extract_ngrams(texts: pa.Array) -> SparseRows:
    """Extract hashed word and word-shape n-grams.

    A word's shape encodes the character classes of its first and last bytes, and whether it
    repeats the previous word.
    """
    data, offsets = arrays.byte_view(texts)
    starts, ends, offsets = arrays.find_word_spans(data, offsets)
    word_hashes = arrays.hash_spans(data, starts, ends)
    is_repeat = np.ones(len(word_hashes), np.uint32)
    is_repeat[
        arrays.run_offsets(word_hashes, arrays.offsets_to_row_indices(offsets))[:-1]
    ] = 0

    char_classes = np.arange(256, dtype=np.uint32)
    for first, last, char_class in (b"aza", b"AZA", b"090", b"\x80\xffa"):
        char_classes[first : last + 1] = char_class
    shapes = (
        char_classes[data[starts]] << 9 | char_classes[data[ends - 1]] << 1 | is_repeat
    )
    return count_ngrams(
        [(word_hashes, WORD_NGRAM), (shapes, SHAPE_NGRAM)], offsets, FEATURE_BITS
    )
