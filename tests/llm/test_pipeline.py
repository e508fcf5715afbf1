import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from almoner.llm import frames, jobs
from almoner.llm.word_cache import read_tokenizer_file
from almoner.sources.tables import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, random_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "row spans kept n_dropped_lines _id _finding _lines score label length a.b".split()
)
DOCUMENT_JOBS = [
    jobs.exact_dedup,
    jobs.line_dedup,
    jobs.best_fit_packing,
    jobs.suffix_array_dedup,
    jobs.sentencepiece_coding,
    jobs.quality_classifier,
    jobs.ngram_jaccard_join,
    jobs.language_id,
]


def folder(spark, path, rows, labels=(), extra_columns=()):
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in rows
    ]
    docs_df = create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(extra_columns, F.lit("mine"))
    )
    docs_df.coalesce(1).write.parquet(f"{path}/documents.parquet")
    labels = create_local_dataframe(spark, labels, "doc_id long, quality long")
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory):
    return folder(spark, tmp_path_factory.mktemp("no_documents"), [])


@pytest.fixture(scope="module")
def odd_documents(spark, tmp_path_factory):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (50, "twice"), (50, "twice")]
    return folder(
        spark,
        tmp_path_factory.mktemp("odd_documents"),
        rows,
        [(5, 1)],
        CONFLICTING_COLUMNS,
    )


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    clean_texts = [random_text(rng, 150) for _ in range(19)] + [random_text(rng, 5_000)]
    # Deliberately corrupted text.
    low_quality_texts = [
        random_text(rng, 80).upper().replace(" ", "!! ") for _ in range(10)
    ]
    unique_suffix = f"|{random_text(rng, 100)}"
    texts = [
        f"{text}\nVisit us on page {n}" for n, text in enumerate(clean_texts)
    ] + low_quality_texts
    texts += [
        apply_random_edits(rng, clean_texts[1], 1),
        clean_texts[2][:400] + unique_suffix,
    ]
    labels = [(n, int(n < 20)) for n in range(0, 30, 2)]

    pieces_df = corpus_pipeline.run(
        spark, folder(spark, tmp_path, enumerate(texts), labels)
    )
    ids_by_doc = {}
    for row in pieces_df.orderBy("piece").collect():
        ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(None, "byte_bpe_50k.json"))
    expected = dict(enumerate(clean_texts)) | {0: texts[0], 31: unique_suffix}
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_edge_case_rows_and_conflicting_columns(
    spark, odd_documents, name, stage
):
    docs_df = spark.read.parquet(f"{odd_documents}/documents.parquet")
    result_df = stage(spark, docs_df, odd_documents)
    if name == "best_fit_packing":
        assert result_df.count() == docs_df.count()
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert sorted(result_df.collect(), key=str) == sorted(
            docs_df.collect(), key=str
        )


@pytest.mark.parametrize("job", DOCUMENT_JOBS)
def test_job_returns_one_row_per_edge_case_document(spark, odd_documents, job):
    output_ids = [
        row.doc_id
        for row in job(spark, odd_documents).collect()
        if row.doc_id is not None
    ]
    assert sorted(output_ids) == [*range(len(EDGE_CASE_TEXTS)), 50, 50]


@pytest.mark.parametrize("job", [*DOCUMENT_JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, no_documents, job):
    assert job(spark, no_documents).collect() == []
