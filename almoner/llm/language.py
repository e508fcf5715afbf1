"""Language identification using sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams. Training uses follow-the-regularised-
leader (FTRL) with L1 and L2 penalties (McMahan et al., 2013): shards of the examples are trained
in parallel, and their accumulators are averaged after each epoch. Temperature scaling, fitted on
a held-out calibration set, converts the scores into calibrated probabilities.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm import arrays
from almoner.llm.frames import hash_uniform, workspace
from almoner.llm.sparse import SparseRows, count_ngrams, document_frequencies
from almoner.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
FEATURE_BITS = 16
MAX_NGRAM_LENGTH = 3
MAX_LANGUAGES = 500
EXAMPLES_PER_SHARD = 1_000
CALIBRATION_FRACTION = 0.1

# Lowercases letters and marks and maps everything else to a space, up to the East Asian scripts.
_CASE_FOLD_TABLE = np.array(
    [
        ord(char.lower()[0] if unicodedata.category(char)[0] in "LM" else " ")
        for char in map(chr, range(0x3040))
    ],
    np.uint32,
)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL hyperparameters and update rule. State has two accumulators per feature and language."""

    rate: float = 4.0
    smoothing: float = 0.05
    l1: float = 0.002
    l2: float = 0.001
    epochs: int = 2

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums = state[:, 0]
        squared_grad_sums = state[:, 1]
        thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return thresholded / (
            (self.smoothing + np.sqrt(squared_grad_sums)) / self.rate + self.l2
        )

    def learn(
        self, state: np.ndarray, vector: tuple[np.ndarray, np.ndarray], label: int
    ) -> None:
        """Update the state in place with one example."""
        features, values = vector
        active_state = state.take(features, 0)
        weights = self.weights(active_state)
        errors = _softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        squared_grad_sums = active_state[:, 1] + gradient * gradient
        sigma = (np.sqrt(squared_grad_sums) - np.sqrt(active_state[:, 1])) / self.rate
        active_state[:, 0] += gradient - sigma * weights
        active_state[:, 1] = squared_grad_sums
        state[features] = active_state


@dataclass(frozen=True)
class LanguageModel:
    """Trained language classifier. `weights` has one row per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct column with the most likely `lang` and its probability, `score`.

        Ties are broken alphabetically. Texts that are null or contain no letters get `und` with
        a score of 0, as do all texts if the model had no training data.
        """

        @F.arrow_udf("struct<lang: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            labels = np.full(len(texts), len(self.languages))
            scores = np.zeros(len(texts))
            valid_rows = np.flatnonzero(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            if self.languages and len(valid_rows):
                probs = _softmax(self.logits(texts)[valid_rows] / self.temperature)
                labels[valid_rows], scores[valid_rows] = probs.argmax(
                    axis=1
                ), probs.max(axis=1)
            names = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(labels)
            return pa.StructArray.from_arrays([names, scores], ["lang", "score"])

        return predict_language(text)

    def logits(self, texts: pa.Array) -> np.ndarray:
        batches = arrays.slice_text_batches([pa.record_batch({"text": texts})])
        matrices = (_tf_idf(batch["text"], self.idf) for batch in batches)
        return np.hstack(
            [[matrix.dot(w) for w in self.weights] for matrix in matrices], dtype=float
        ).T


def fit_language_model(
    documents: DataFrame,
    examples_per_language: int = 5_000,
    ftrl: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageModel:
    """Train a language classifier on `text` and `lang`, ignoring rows where either is null.

    Document frequencies are computed over all remaining rows. The weights are fitted on a
    deduplicated sample, selected by text hash, of about `examples_per_language` rows per
    language, or all rows for languages with fewer.
    """
    labelled = documents.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    labelled = labelled.toDF("lang", "text").dropna()
    counts_df = labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")))
    counts = dict(sorted(counts_df.limit(MAX_LANGUAGES + 1).collect()))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values.")
    if not counts:
        return LanguageModel((), np.ones(0), np.ones(0))

    class_sizes = np.array(list(counts.values()))
    sample_sizes = np.minimum(class_sizes, examples_per_language)
    sample_rates = (sample_sizes / class_sizes).tolist()
    # Skip the calibration holdout for languages with few examples; training needs all of them.
    holdout_rates = (
        CALIBRATION_FRACTION * sample_sizes / class_sizes * (sample_sizes >= 20)
    ).tolist()
    num_shards = math.ceil(sample_sizes.sum() / EXAMPLES_PER_SHARD)
    label = F.array_position(F.lit(list(counts)), F.col("lang")).cast("int") - 1
    with workspace(documents.sparkSession):
        idf = _compute_idf(labelled)
        sample = materialize(
            labelled.select(
                "text", label.alias("label"), hash_uniform("text").alias("lot")
            )
            .where(F.col("lot") < F.get(F.lit(sample_rates), "label"))
            .distinct()
            .withColumn("spared", F.col("lot") < F.get(F.lit(holdout_rates), "label"))
        )
        state = np.zeros((len(idf), 2, len(counts)), np.float32)
        for epoch in range(ftrl.epochs):
            state = _train_epoch(
                sample.where("not spared"), idf, ftrl, state, num_shards, epoch
            )
        model = LanguageModel(tuple(counts), idf, ftrl.weights(state).T.copy())
        return replace(
            model, temperature=_fit_temperature(model, sample.where("spared"))
        )


def _extract_ngrams(texts: pa.Array) -> SparseRows:
    padded = pc.binary_join_element_wise(
        " ", texts.cast(pa.string()).fill_null(""), " ", ""
    )
    data, _ = arrays.byte_view(padded)
    codepoints = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    folded = np.where(
        codepoints < len(_CASE_FOLD_TABLE),
        _CASE_FOLD_TABLE.take(codepoints, mode="clip"),
        codepoints,
    )
    offsets = arrays.counts_to_offsets(pc.utf8_length(padded).to_numpy())
    return count_ngrams([(folded, MAX_NGRAM_LENGTH)], offsets, FEATURE_BITS)


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    ngrams = _extract_ngrams(texts)
    return ngrams.unit((1 + np.log(ngrams.values)) * idf.take(ngrams.features))


def _compute_idf(texts: DataFrame) -> np.ndarray:
    num_features = 1 << FEATURE_BITS

    def extract_features_with_total(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(
            _extract_ngrams(batch["text"]).features,
            np.full(len(batch), num_features, np.int32),
        )

    frequencies = 1 + document_frequencies(
        texts.select("text"), extract_features_with_total, num_features + 1
    )
    return (1 + np.log(frequencies[num_features] / frequencies[:num_features])).astype(
        np.float32
    )


def _train_epoch(
    examples: DataFrame,
    idf: np.ndarray,
    ftrl: FtrlOptimizer,
    state: np.ndarray,
    num_shards: int,
    epoch: int,
) -> np.ndarray:
    """Train each shard independently starting from `state`, and return the averaged state."""

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = state.copy()
        for batch in arrays.slice_text_batches(shard.sort_by("turn").to_batches()):
            for vector, label in zip(
                _tf_idf(batch["text"], idf), batch["label"].to_pylist()
            ):
                ftrl.learn(local_state, vector, label)
        delta = (local_state - state).reshape(-1)
        indices = np.flatnonzero(delta)
        return pa.table({"cell": indices, "change": delta[indices]})

    deltas = (
        examples.select(
            "text", "label", F.xxhash64(F.lit(epoch), "lot", "label").alias("turn")
        )
        .withColumn("shard", F.pmod("turn", F.lit(num_shards)))
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "cell long, change float")
        .groupBy("cell")
        .agg(F.sum("change").alias("change"))
        .toArrow()
    )
    averaged_state = state.copy()
    averaged_state.reshape(-1)[deltas["cell"].to_numpy()] += (
        deltas["change"].to_numpy() / num_shards
    )
    return averaged_state


def _fit_temperature(model: LanguageModel, examples: DataFrame) -> float:
    """Return the temperature minimizing log loss. A log-normal prior prevents collapse to 0."""

    def compute_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = list(model.logits(batch["text"]))
            yield pa.record_batch({"label": batch["label"], "logits": logits})

    scored = examples.mapInArrow(
        compute_logits, "label int, logits array<double>"
    ).toArrow()
    if not len(scored):
        return 1.0
    logits = arrays.list_view(scored["logits"])[0].reshape(len(scored), -1)
    label_indices = np.arange(len(logits)), scored["label"].to_numpy()

    def loss(temperature: float) -> float:
        likelihoods = _softmax(logits / temperature)[label_indices]
        return np.log(temperature) ** 2 / 2 - np.log(likelihoods + 1e-300).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
