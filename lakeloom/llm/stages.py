"""Pipeline stages that turn raw documents into training tokens.

Each stage takes a session, the output of the previous stage and the source table directory. All stages process full
texts of any length and return empty output for empty input. All but the last return exactly their input columns,
including extra columns of any name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.arrays import prevent_filter_pushdown
from lakeloom.llm.frames import store
from lakeloom.llm.jaccard_join import drop_near_duplicates
from lakeloom.llm.jobs import TRAINING_MIX, encode_with_checksums, read_corpus
from lakeloom.llm.line_dedup import remove_similar_lines
from lakeloom.llm.mixing import mix_sources
from lakeloom.llm.quality_rules import MIN_WORDS, classify_quality
from lakeloom.session import temporary_scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_MIN_RETAINED_FRACTION = 0.5


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the rest in ``others`` to avoid name collisions with columns added by operators."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _unpack_columns(packed: DataFrame, columns: Sequence[str]) -> DataFrame:
    return packed.select(
        *(
            F.col(name) if name == "text" else F.col("others")[name].alias(name)
            for name in columns
        )
    )


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return _unpack_columns(
        classify_quality(_pack_columns(docs)).filter("kept"), docs.columns
    )


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents with too little text left.

    A near-duplicate document is reduced to its few edited lines, which no later stage could match to the original.
    A document is therefore dropped if it loses more than half of its characters or falls below ``MIN_WORDS`` words.

    ``n_chars`` is recomputed. Rows with a null id, and texts that are null or had no words, pass through unchanged.
    Rows that share an id are not treated as duplicates of each other.
    """
    packed = _pack_columns(docs).withColumn(
        "least_chars", F.length("text") * _MIN_RETAINED_FRACTION
    )
    deduped = remove_similar_lines(packed, least_words=MIN_WORDS).withColumn(
        "text", prevent_filter_pushdown(F.col("text"))
    )
    retained = _unpack_columns(
        deduped.filter("text IS NULL OR length(text) >= least_chars"), docs.columns
    )
    return retained.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the rows with the lowest id in each near-duplicate group, plus rows with a null id or no words."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero, one or two times with its original id.

    Null is treated as its own source, null and empty texts have zero weight, and duplicate rows are sampled together.
    """
    return mix_sources(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return token ids for every row, including duplicates, with checksums of the ids and the decoded text.

    Null text is encoded as an empty string. Only ``doc_id`` and ``source`` are kept from the input columns.
    """
    encoded = encode_with_checksums(docs.select("doc_id", "source", "text"))
    return encoded.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "source", "token_ids"
    )


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages on ``documents``, materializing each result except the last to shared storage.

    A stage's temporary tables, some as large as the corpus, are deleted once its result is materialized.
    """
    *upstream_stages, final_stage = (stage for _, stage in stages)
    docs = read_corpus(spark, data_dir, "documents")
    outer_context = copy_context()
    for stage in upstream_stages:
        with temporary_scratch(spark):
            docs = outer_context.run(store, stage(spark, docs, data_dir))
    return final_stage(spark, docs, data_dir)
