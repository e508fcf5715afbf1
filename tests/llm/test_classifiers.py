import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from almoner.llm import jobs, quality
from almoner.llm.language import FtrlOptimizer, fit_language_model
from almoner.llm.quality import fit_linear_svm, fit_quality_model
from almoner.llm.sparse import SparseRows, count_ngrams
from almoner.llm.tables import read_corpus_table
from almoner.sources.tables import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

LABEL_SCHEMA = "doc_id long, quality long"


def test_ngrams_are_counted_within_each_text():
    symbols = np.array([1, 2, 1, 2, 7, 1, 2])
    offsets = np.array([0, 4, 4, 5, 7])
    rows = list(count_ngrams([(symbols, 3)], offsets, 16))
    assert [sorted(counts) for _, counts in rows] == [
        [1, 1, 1, 2, 2, 2],
        [],
        [1],
        [1, 1, 1],
    ]
    assert set(rows[3][0]) < set(rows[0][0])


def test_linear_svm_maximizes_margin():
    features = SparseRows(
        np.arange(5), np.zeros(4, int), np.array([0.5, 4, -0.5, -3], np.float32)
    )
    weights, bias = fit_linear_svm(
        features, np.array([1, 1, -1, -1]), cost=100, tolerance=1e-5
    )
    assert (weights[0], bias) == pytest.approx((2, 0), abs=1e-3)


@pytest.mark.parametrize("task_bytes", [quality.SOLVER_BYTES_PER_TASK, 300_000])
def test_quality_model_accuracy_on_held_out_documents(
    spark, sample_dir, monkeypatch, task_bytes
):
    monkeypatch.setattr(quality, "SOLVER_BYTES_PER_TASK", task_bytes)
    labels = read_corpus_table(spark, sample_dir, "labels")
    predictions_df = (
        jobs.quality_classifier(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    acceptance_rates = dict(
        predictions_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert acceptance_rates[1] >= 0.98 and acceptance_rates[0] <= 0.1


def test_quality_model_handles_edge_case_labels_and_texts(spark):
    good = "A calm and plain sentence. "
    bad = "BUY!! NOW!! "
    texts = [good, bad, bad, good * 50_000, bad * 50_000, *EDGE_CASE_TEXTS]
    docs = make_documents_df(spark, [*enumerate(texts), (0, good), (None, bad)])
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (99, 0),
    ]
    model = fit_quality_model(docs, create_local_dataframe(spark, labels, LABEL_SCHEMA))
    scores = dict(docs.select("text", model.score()).collect())
    assert scores[good * 50_000] > 0.9 and scores[bad * 50_000] < 0.1
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize(("labels", "side"), [([], 0), ([(0, 1)], 1), ([(0, 0)], -1)])
def test_quality_model_handles_fewer_than_two_classes(spark, labels, side):
    docs = make_documents_df(spark, enumerate(["some text", "other words", None]))
    model = fit_quality_model(docs, create_local_dataframe(spark, labels, LABEL_SCHEMA))
    assert {np.sign(row[0] - 0.5) for row in docs.select(model.score()).collect()} == {
        side
    }


def test_language_id_accuracy_and_calibration_on_held_out_documents(spark, sample_dir):
    ground_truth_df = read_corpus_table(spark, sample_dir, "documents")
    predictions_df = (
        jobs.language_id(spark, sample_dir)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    accuracy, confidence = predictions_df.selectExpr(
        "avg(int(lang_pred = lang))", "avg(score)"
    ).first()
    assert accuracy >= 0.98 and abs(confidence - accuracy) < 0.02


def test_language_id_handles_edge_case_rows(spark):
    rows = [("the cat sat", "en")] * 2 + [("кошка сидела", "ru"), ("猫が座った", "ja")]
    rows += [("unlabelled", None), (None, "xx"), ("", "en")]
    model = fit_language_model(
        create_local_dataframe(spark, rows, "text string, lang string")
    )
    expected = {"THE CAT " * 100_000: "en", "Кошка!": "ru", "猫": "ja"}
    expected |= dict.fromkeys([None, "", "12 … 🙂"], "und")
    predictions = dict(
        make_documents_df(spark, enumerate(expected))
        .select("text", model.identify())
        .collect()
    )
    assert {
        text: prediction.lang for text, prediction in predictions.items()
    } == expected
    assert model.languages == ("en", "ja", "ru") and predictions[None].score == 0


def test_l1_penalty_produces_sparse_weights(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    baseline_model, l1_model = (
        fit_language_model(docs, 50, FtrlOptimizer(l1=l1, epochs=1)) for l1 in (0, 0.05)
    )
    assert (
        0
        < np.count_nonzero(l1_model.weights)
        < np.count_nonzero(baseline_model.weights) / 2
    )
    assert l1_model.logits(pa.array(["the", None])).shape == (2, 4)
