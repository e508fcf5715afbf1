"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data folder. All but the last
preserve the input columns and update `n_chars`. Documents emptied by a stage are dropped; those
that were already null or empty are left to the quality classifier. See each stage's operator for
how it handles null ids, duplicate rows and ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.frames import workspace
from almoner.llm.jaccard_join import drop_near_duplicates
from almoner.llm.line_dedup import drop_recurring_lines
from almoner.llm.packing import tokenize_into_pieces, pack_pieces
from almoner.llm.quality import fit_quality_model
from almoner.llm.suffix_dedup import remove_repeated_passages
from almoner.llm.tables import read_corpus_table, repartition_if_small
from almoner.sources.scratch import IterationCheckpoint


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the folder's `labels` and drop the documents it rejects."""
    return fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels")).accepted(
        docs
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines with a recurring template from all but the first document that has them."""
    cleaned_df = drop_recurring_lines(_pack_rows(docs), keep_first=True)
    return _unpack_rows(cleaned_df, F.col("text"), F.col("n_dropped_lines") > 0)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a lower id."""
    deduplicated_df = remove_repeated_passages(_pack_rows(docs))
    return _unpack_rows(
        deduplicated_df, F.col("kept").cast("string"), F.size("spans") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a packed sequence."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the folder's `documents`, checkpointing between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, packing_stage = (stage for _, stage in STAGES)
    with workspace(spark) as persist_result:
        checkpoint = IterationCheckpoint()
        for stage in cleaning_stages:
            docs = repartition_if_small(checkpoint.replace(stage(spark, docs, sf_dir)))
        return persist_result(packing_stage(spark, docs, sf_dir))


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct next to its id and text to avoid operator column collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unpack_rows(
    packed_df: DataFrame, new_text: Column, is_changed: Column
) -> DataFrame:
    row = F.col("row").withField("text", new_text)
    if "n_chars" in packed_df.schema["row"].dataType.names:
        row = row.withField("n_chars", F.length(new_text).cast("long"))
    row = F.when(is_changed, row).otherwise(F.col("row"))
    return (
        packed_df.where(~is_changed | new_text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )
