"""Jobs that run the corpus operators on a data directory with production parameters.

The directory contains `documents.parquet` (doc_id, text, lang), `labels.parquet` (doc_id, quality)
and `embeddings.parquet` (vec_id, embedding, label). Each job reads only the tables it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.embedding_dedup import find_near_duplicate_vectors
from almoner.llm.exact_dedup import find_exact_duplicates
from almoner.llm.frames import select_texts
from almoner.llm.jaccard_join import near_duplicate_groups
from almoner.llm.language import fit_language_model
from almoner.llm.line_dedup import drop_recurring_lines
from almoner.llm.packing import tokenize_into_pieces, pack_pieces
from almoner.llm.piece_coding import encode_documents
from almoner.llm.piece_model import PieceModel
from almoner.llm.quality import DEFAULT_ACCEPT_THRESHOLD, fit_quality_model
from almoner.llm.suffix_dedup import remove_repeated_passages
from almoner.llm.tables import read_corpus_table


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, up to whitespace."""
    dedup_results = find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in five or more documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return drop_recurring_lines(documents.select("doc_id", "text"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    pieces = tokenize_into_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure passages of 50+ bytes repeated from lower-id documents and hash the remaining text."""
    texts = select_texts(read_corpus_table(spark, data_dir, "documents"))
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(texts, whole_characters=False).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors within each label that are connected by a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def sentencepiece_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to its text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_documents(documents, PieceModel.load(), verify=True)
    return encoded.withColumn("n_ids", F.size("ids").cast("long"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels of 80% of the documents and score all of them."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_quality_model(documents, labels.where(~held_out))
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DEFAULT_ACCEPT_THRESHOLD).cast("int")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, shingle_words=4, threshold=0.85)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    prediction = fit_language_model(documents.where(~held_out)).identify()
    return documents.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
