"""Prepare training tokens from raw documents: filter, deduplicate lines and documents, mix sources and tokenize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.llm import stages

STAGES = [
    ("quality_rules", stages.keep_good_documents),
    ("line_dedup", stages.strip_repeated_lines),
    ("near_duplicates", stages.keep_one_of_near_copies),
    ("source_mix", stages.mix_to_weights),
    ("byte_bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing intermediate results to Parquet."""
    return stages.run_stages(spark, sf_dir, STAGES)
