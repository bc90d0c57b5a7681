"""Predefined corpus jobs. Each takes a session and the directory with ``documents``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import hashlib
import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.errors import SettingsError
from lakeloom.functions.arrays import prevent_filter_pushdown
from lakeloom.llm.byte_bpe import encode_and_decode
from lakeloom.llm.clustering import cluster_vectors
from lakeloom.llm.frames import store
from lakeloom.llm.jaccard_join import jaccard_components
from lakeloom.llm.line_dedup import remove_similar_lines
from lakeloom.llm.mixing import MixConfig, plan_mix, cyclic_weights
from lakeloom.llm.nearest import build_index, search_index
from lakeloom.llm.periodic_runs import collapse_runs, get_most_repeated_run
from lakeloom.llm.pii import detect_pii
from lakeloom.llm.pii_rules import DETERMINISTIC_PII_TYPES, AMBIGUOUS_PII_TYPES
from lakeloom.llm.quality_classifier import score_quality, train_classifier
from lakeloom.llm.quality_rules import classify_signals, add_quality_signals
from lakeloom.llm.token_counts import count_tokens
from lakeloom.llm.url_filter import apply_url_rules, create_url_rules
from lakeloom.llm.warc import assemble_captures, payload_digest, read_warc, write_warc
from lakeloom.session import new_scratch_path, create_small_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

CRAWL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
TRAINING_MIX = MixConfig(cyclic_weights((3, 1, 2)), volume=1.5, most_copies=2)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError(
            f"Pass the path of a tokenizer file, or set TOKENIZER_DIR to the folder that has {name}"
        )
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl rules and return each page's verdict and matching rule."""
    verdicts = apply_url_rules(
        read_corpus(spark, data_dir, "pages"), create_url_rules(spark, CRAWL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    docs = read_corpus(spark, data_dir, "documents")
    return count_tokens(docs, model_file or tokenizer_file(PIECE_MODEL)).select(
        "doc_id", "n_tokens"
    )


def encode_with_checksums(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and SHA-256 checksums of the ids and of their decoded bytes."""
    encoded = encode_and_decode(docs, rank_file or tokenizer_file(RANK_FILE))
    validation_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(validation_columns).drop("decoded")


def document_encodings(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return checksums for comparing tokenizer runs."""
    encoded = encode_with_checksums(
        read_corpus(spark, data_dir, "documents"), rank_file
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return jaccard_components(read_corpus(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    return remove_similar_lines(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_lines_removed"
    )


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals and whether the quality rules vote to keep it."""
    signals = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    verdicts = classify_signals(
        add_quality_signals(read_corpus(spark, data_dir, "documents")).drop("text")
    )
    return verdicts.select(
        "doc_id", *signals, "base_failed", "kept", "quality_probability", "objections"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of ``query_every``."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % query_every == 0)
    )


def training_mix(
    spark: SparkSession, data_dir: str, recipe: MixConfig = TRAINING_MIX
) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    plan = plan_mix(read_corpus(spark, data_dir, "documents"), recipe)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return a summary of each page.

    Length and digest are computed from the archived payload. A revisit uses the payload of the response it refers to.
    """
    pages = read_corpus(spark, data_dir, "pages")
    files = write_warc(
        pages, folder or new_scratch_path(spark, "warc"), datetime.now(timezone.utc)
    )
    records = read_warc(files).select(
        *(
            "path",
            "record_number",
            "record_id",
            "record_type",
            "concurrent_to",
            "refers_to",
        ),
        F.col("fields")["page-id"].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
    )
    captures = store(
        assemble_captures(records).select(
            F.get("metadata", 0)["page_id"].alias("page_id"),
            F.coalesce("response.refers_to", "capture_id").alias("stored_in"),
            *(
                "response.record_type",
                "response.payload_bytes",
                "response.payload_digest",
            ),
        )
    )
    responses = (
        captures.filter("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "stored_page")
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("stored_page")).alias(
        "refers_to"
    )
    resolved = captures.select("page_id", "record_type", "stored_in").join(
        responses, "stored_in", "left"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on weak labels derived from the corpus, and score each document."""
    docs = read_corpus(spark, data_dir, "documents")
    return score_quality(docs, train_classifier(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def embedding_clusters(
    spark: SparkSession, data_dir: str, dimensions: int = 64, clusters: int = 8
) -> DataFrame:
    """Return each vector's cluster and squared distance, with cluster and total inertia and a centroid checksum."""
    members, centroids = cluster_vectors(
        read_corpus(spark, data_dir, "embeddings"), dimensions, clusters, seed=3
    )
    inertias = dict(
        members.groupBy("cluster")
        .agg(F.sum(F.col("distance").cast("decimal(38,0)")))
        .dropna()
        .collect()
    )
    summary = (
        {
            "cluster": cluster_id,
            "cluster_inertia": inertia,
            "inertia": sum(inertias.values()),
            "centroid_sha256": hashlib.sha256(
                ",".join(map(str, centroids[cluster_id])).encode()
            ).hexdigest(),
        }
        for cluster_id, inertia in inertias.items()
    )
    schema = "cluster int, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid_sha256 string"
    inertia_columns = {
        name: F.col(name).try_cast("long") for name in ("cluster_inertia", "inertia")
    }
    enriched = members.join(
        create_small_df(spark, summary, schema).withColumns(inertia_columns),
        "cluster",
        "left",
    )
    return enriched.select(*members.columns, *inertia_columns, "centroid_sha256")


def summarize_repeated_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and checksums of its runs and collapsed text."""
    collapsed = collapse_runs(docs).withColumn(
        "top", get_most_repeated_run(F.col("runs"))
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    words = F.trim(
        F.regexp_replace(
            F.coalesce("collapsed", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(words, 256).alias("collapsed_sha256"),
    )


def document_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the periodic repetitions in each document."""
    return summarize_repeated_runs(read_corpus(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a checksum for deterministic types."""

    def filter_spans(name: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == name)

    def format_spans(names: list[str]) -> Column:
        spans = F.concat(*map(filter_spans, names))
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    deterministic, ambiguous = (
        [t.name for t in types]
        for types in (DETERMINISTIC_PII_TYPES, AMBIGUOUS_PII_TYPES)
    )
    detections = detect_pii(read_corpus(spark, data_dir, "documents"))
    return detections.select(
        "doc_id", prevent_filter_pushdown(F.col("spans")).alias("spans")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in deterministic
        ),
        F.sha2(format_spans(deterministic), 256).alias("base_sha256"),
        format_spans(deterministic + ambiguous).alias("spans"),
    )
