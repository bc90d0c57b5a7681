"""Remove near-duplicates of earlier lines across the whole corpus, using only built-in Spark functions.

This is an exact set-similarity join on the words of each line.

1. Count word frequencies over all lines to get a global token order, rarest first.
2. Deduplicate lines with identical word sets, representing the first by its size and its prefix in that order.
3. Semi-join the prefixes, with length and positional filters, to find sets with at least one candidate match. The
   join stops at the first match and shuffles no text. Short lines of common words, as in tables and logs, join on word
   pairs, which are far more selective. Unless a word is rare, only lines of similar size are joined on it.
4. Fetch only the candidate lines, shuffling very little other text. Pair them using the same filters and verify
   their similarity on the actual words.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.arrays import prevent_filter_pushdown
from lakeloom.llm.frames import (
    temp_column_name,
    named,
    store,
    tuned,
    with_derived_columns,
    with_lookup_columns,
)
from lakeloom.llm.similarity import JaccardBound
from lakeloom.llm.words import has_min_words

# Words are counted in 2^18 hash buckets, so the frequency table takes that many bytes regardless of corpus size.
# Collisions can overestimate a word's frequency, which adds comparisons but never loses a match.
_BUCKET_BITS = 18
# A frequency level is the logarithm of a count, in four bits. Four fractional bits order the words within a level.
_LEAST_LEVEL, _TOP_LEVEL = -8, 7
# Counts are scaled to occurrences per 2^27 words, so that a large corpus does not put every bucket at the top level.
_SCALE_BITS = 27
# A token packs its level above 60 bits of fraction and hash, so tokens sort rarest first. Lowest-level ones occur once.
_HASH_BITS = 60
# Tokens at this level have unbounded frequency, so they are salted and always pass the semi-join, avoiding skew.
_CROWDED_LEVEL = _TOP_LEVEL
# At or above this level, tokens are indexed in pairs, for sets whose prefix is short enough to yield few pairs.
_COMMON_LEVEL, _LONGEST_PAIRED_PREFIX = 5, 6
# At or above this level, enough sets share a token that it is worth splitting them into size bands.
_BANDED_LEVEL = -1
# Spark's radix sort takes one pass per key byte, so join keys are truncated. Collisions only add comparisons.
_KEY_BITS = 31
# Lines with at least this many tokens get a second 64-bit parity bitmap.
_LONG_LINE_THRESHOLD = 80
_SUMMARY_COLUMNS = ("node", "size", "parity", "half_parity")
_TOKEN_JOIN_CONDITION = "one.token = other.token"
# The keys are hashes that form many small groups, so Spark's low-cardinality optimizations only add overhead.
# The fast aggregation hash map helps once it can hold every bucket. Small batches fit in the CPU cache.
_HIGH_CARDINALITY_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(_BUCKET_BITS),
    "spark.sql.inMemoryColumnarStorage.batchSize": "500",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
}


def _store(rows: DataFrame) -> DataFrame:
    return store(rows, {"parquet.enable.dictionary": "false"})


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and replace all ASCII whitespace except line feeds with spaces."""
    replaced, needs_replacement = text, F.lit(False)
    for character in "\t\v\f\r":
        replaced = F.replace(replaced, F.lit(character), F.lit(" "))
        needs_replacement |= text.contains(character)
    # Searching is several times faster than replacing, even when there is nothing to replace.
    return F.lower(F.when(needs_replacement, replaced).otherwise(text))


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return one row per line with ``id``, ``version`` (document text hash), line ``number`` and word ``hashes``."""
    numbered = F.posexplode(F.split(_normalize_text(F.col("text")), "\n")).alias(
        "number", "line"
    )
    lines = texts.withColumn(
        "version", prevent_filter_pushdown(F.xxhash64("text"))
    ).select("id", "version", numbered)
    hashes = "array_except(transform(split(line, ' '), word -> xxhash64(word)), array(xxhash64('')))"
    return lines.withColumn("hashes", F.expr(hashes)).drop("line")


def _build_bucket_array(bitmasks: DataFrame) -> DataFrame:
    """Combine ``bits`` by bitwise OR per bucket (``cell``), and return one row with all buckets as array ``cells``."""
    empty_buckets = bitmasks.sparkSession.range(1 << _BUCKET_BITS).withColumn(
        "bits", F.lit(0).cast("tinyint")
    )
    buckets = (
        bitmasks.union(empty_buckets)
        .groupBy("cell")
        .agg(F.bit_or("bits").alias("bits"))
    )
    return _store(
        buckets.agg(
            F.sort_array(F.collect_list(F.struct("cell", "bits")))["bits"].alias(
                "cells"
            )
        )
    )


def _bloom_prefilter(rows: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` may be in ``lookup_keys``, so that a later join need not shuffle the rest.

    Each lookup key sets one bit of a fixed-size Bloom filter, so false positives increase with the number of keys.
    """
    bucket = F.shiftrightunsigned(F.xxhash64(key), 64 - _BUCKET_BITS)
    bit = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    buckets = _build_bucket_array(
        lookup_keys.select(bucket.alias("cell"), F.expr(bit).alias("bits"))
    ).scalar()
    return rows.filter(buckets[bucket].bitwiseAND(F.expr(bit)) != 0)


def _build_frequency_table(lines: DataFrame) -> DataFrame:
    """Count word frequencies over all lines and return a single row with the bucket array.

    A hash's top bits select its bucket, which holds the XOR mask that turns its top byte into level and fraction.
    """
    bucket = F.shiftrightunsigned("hash", 64 - _BUCKET_BITS).alias("cell")
    counts = _store(
        lines.select(F.explode("hashes").alias("hash")).groupBy(bucket).count()
    )
    total_words = counts.agg(F.sum("count")).first()[0] or 0
    log_frequency = f"log2(count / {1 << (total_words >> _SCALE_BITS).bit_length()})"
    level = f"least(if(count = 1, 0, greatest({log_frequency}, 1)) + {_LEAST_LEVEL}, {_TOP_LEVEL})"
    top_byte = f"shiftright(shiftleft(cell, {64 - _BUCKET_BITS}), 56)"
    return _build_bucket_array(
        counts.selectExpr("cell", f"tinyint(floor({level} * 16) ^ {top_byte}) AS bits")
    )


def _add_sorted_tokens(lines: DataFrame) -> DataFrame:
    """Replace ``hashes`` with sorted ``tokens``. The optimizer inlines the bucket array as a constant in the lambda."""
    # This expression is interpreted for every word, so it is kept short and reads a table that fits in the CPU cache.
    token = (
        f"shiftleft(bigint(cells[shiftrightunsigned(h, {64 - _BUCKET_BITS})]), 56) ^ h"
    )
    tokens = f"sort_array(transform(hashes, h -> coalesce({token}, 0L))) AS tokens"
    return lines.withColumn("cells", _build_frequency_table(lines).scalar()).selectExpr(
        "id", "version", "number", tokens
    )


def _deduplicate_token_sets(texts: DataFrame, bound: JaccardBound) -> DataFrame:
    """Keep the first line for each word set and all blank lines, with the columns the candidate filters need.

    ``prefix`` is one token longer than the prefix filter requires, so that it holds two tokens of any similar set.
    Each token flips one of 64 bits in ``parity``. In long lines, half of the tokens also flip it in ``half_parity``.
    """
    size = F.size("tokens")
    half_parity = F.expr(
        "aggregate(tokens, 0L, (bits, t) -> bits ^ shiftleft(shiftright(t, 6) & 1, int(t & 63)))"
    )
    summary = {
        "size": size,
        "fingerprint": F.when(size > 0, F.xxhash64("tokens")).otherwise(
            F.xxhash64("id", "number")
        ),
        "parity": F.expr(
            "aggregate(tokens, 0L, (bits, t) -> bits ^ shiftleft(1L, int(t & 63)))"
        ),
        "half_parity": F.when(size >= _LONG_LINE_THRESHOLD, half_parity),
        "prefix": F.slice("tokens", 1, bound.prefix_length(size) + 1),
    }
    rank = F.rank().over(
        Window.partitionBy("fingerprint", "parity").orderBy("id", "number")
    )
    # Persist because tokenization is the most expensive step, and both counting and sorting use its output.
    lines = _hash_lines(texts).persist(StorageLevel.DISK_ONLY)
    try:
        deduped = (
            _add_sorted_tokens(lines)
            .withColumns(summary)
            .drop("tokens")
            .withColumn("rank", rank)
            .filter("rank = 1")
        )
        return _store(
            deduped.drop("fingerprint", "rank").withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
    finally:
        lines.unpersist(blocking=True)


def _is_candidate_pair(bound: JaccardBound) -> Column:
    """Check whether the postings ``one`` and ``other`` pass the length, positional and bitmap filters.

    Each differing parity bit implies a word that only one line has (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    full_xor = F.expr("one.parity ^ other.parity")
    half_xor = F.expr("one.half_parity ^ other.half_parity")
    min_distance = F.coalesce(
        F.bit_count(half_xor) + F.bit_count(full_xor.bitwiseXOR(half_xor)),
        F.bit_count(full_xor),
    )
    size = F.col("one.size")
    other_size = F.col("other.size")
    sizes_compatible = F.expr("other.size <= one.reach AND one.size <= other.reach")
    return sizes_compatible & bound.suffices(
        F.shiftright(size + other_size - min_distance, 1), size, other_size
    )


def _add_size_band_keys(postings: DataFrame, bound: JaccardBound) -> DataFrame:
    """Give each power-of-two size band its own join ``key``, unless the token is rare.

    Two sets join in the smaller set's band, so each posting is replicated to every band that could hold that set.
    """
    size = F.col("size")
    size_limits = bound.least_overlap(size), F.least(
        size, bound.largest_partner(size, F.col("rest"))
    )
    bands = F.sequence(*(F.floor(F.log2(limit)) for limit in size_limits))
    band = F.explode(
        F.when(F.col("first") >= _BANDED_LEVEL << _HASH_BITS, bands).otherwise(
            F.lit([0])
        )
    )
    return (
        postings.withColumn("band", band)
        .withColumn("key", F.expr("key ^ band"))
        .drop("band")
    )


def _build_postings(sets: DataFrame, bound: JaccardBound) -> DataFrame:
    """Build an inverted index with one row per set and join ``key``, and the maximum overlap possible for that key.

    Similar sets join on the ``first`` token they share. If that token is common and both sets are short, they join
    on their first two shared tokens instead.
    """
    size = F.col("size")
    position = F.col("position")
    first = F.col("first")
    tokens = sets.select("*", F.posexplode("prefix").alias("position", "first"))
    tokens = tokens.filter(
        (position < bound.prefix_length(size))
        & (F.shiftright(first, _HASH_BITS) > _LEAST_LEVEL)
    )

    def is_paired(size: Column) -> Column:
        return (first >= _COMMON_LEVEL << _HASH_BITS) & (
            bound.prefix_length(size) <= _LONGEST_PAIRED_PREFIX
        )

    always_paired = is_paired(bound.largest_partner(size, size)) & (
        bound.least_overlap(size) > 1
    )
    # Emit single and pair keys from one generator. With a union, Spark would split the join and shuffle postings twice.
    prefix_tail = F.slice(
        "prefix", position + 1, F.when(is_paired(size), size).otherwise(1)
    )
    postings = tokens.select("*", F.posexplode(prefix_tail).alias("step", "second"))
    postings = postings.filter((F.col("step") > 0) | ~always_paired)
    key = "IF(step = 0, first, xxhash64(first, second))"
    rest = "size - position - greatest(step - 1, 0)"
    return _add_size_band_keys(
        postings.selectExpr(
            *_SUMMARY_COLUMNS, "first", f"{key} AS key", f"{rest} AS rest"
        ),
        bound,
    )


def _build_candidate_postings(sets: DataFrame, bound: JaccardBound) -> DataFrame:
    """Return one row per set and join key (``token``) on which the set may match another set."""
    max_match_size = bound.largest_partner(F.col("size"), F.col("rest")).alias("reach")
    # Salt hot keys into a range above all regular keys, where each posting matches itself.
    is_hot_key = F.col("first") >= _CROWDED_LEVEL << _HASH_BITS
    key_limit = 1 << _KEY_BITS
    key = F.col("key").bitwiseAND(key_limit - 1)
    salt = F.xxhash64("node").bitwiseAND(key_limit - 1) + key_limit
    token = F.when(is_hot_key, key.bitwiseXOR(salt)).otherwise(key).alias("token")
    postings = (
        _build_postings(sets, bound)
        .select(token, *_SUMMARY_COLUMNS, max_match_size)
        .hint("merge")
    )
    is_match = (_is_candidate_pair(bound) & F.expr("one.node != other.node")) | (
        F.col("one.token") >= key_limit
    )
    matched = postings.alias("one").join(
        postings.alias("other"), F.expr(_TOKEN_JOIN_CONDITION) & is_match, "left_semi"
    )
    token = F.col("token")
    return _store(
        matched.withColumn(
            "token", F.when(token >= key_limit, token.bitwiseXOR(salt)).otherwise(token)
        )
    )


def _lookup_lines(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Look up the ``version``, position (``place``) and original text (``line``) of each set."""
    line_refs = _store(
        sets.groupBy("id", "version").agg(
            F.collect_list(F.struct("node", "number")).alias("wanted")
        )
    )
    hashed_docs = texts.withColumn(
        "version", prevent_filter_pushdown(F.xxhash64("text"))
    )
    matched_docs = _bloom_prefilter(hashed_docs, line_refs, "version").join(
        line_refs, ["id", "version"]
    )
    lines = "transform(wanted, it -> struct(it.node AS node, struct(id, it.number) AS place, lines[it.number] AS line))"
    return _store(
        matched_docs.withColumn("lines", F.split("text", "\n")).selectExpr(
            "version", f"inline({lines})"
        )
    )


def _verified(pairs: DataFrame, lines: DataFrame, bound: JaccardBound) -> DataFrame:
    """Return the ``node`` of each (``node``, ``earlier``) pair whose word sets meet the Jaccard threshold."""

    def to_word_set(column: str) -> Column:
        return F.array_remove(
            F.array_distinct(F.split(_normalize_text(F.col(column)), " ")), ""
        )

    lines_by_node = lines.select("node", "line")
    joined = pairs.join(lines_by_node, "node").join(
        lines_by_node.toDF("earlier", "earlier_line"), "earlier"
    )
    sets = joined.select(
        "node",
        to_word_set("line").alias("words"),
        to_word_set("earlier_line").alias("earlier_words"),
    )
    is_similar = prevent_filter_pushdown(
        bound.similar(F.col("words"), F.col("earlier_words"))
    ).alias("similar")
    return sets.select("node", is_similar).filter("similar").drop("similar")


def _find_near_duplicate_sets(
    postings: DataFrame, lines: DataFrame, bound: JaccardBound
) -> DataFrame:
    """Return the nodes of the sets that are near-duplicates of an earlier set.

    One match is enough, so each set is first compared with the most promising of a few leaders (the earliest sets for
    its tokens). This resolves a large near-duplicate cluster with one comparison per set. Only the sets that remain
    unmatched are compared with all their earlier candidates.
    """
    prev_token = F.lag("token").over(
        Window.partitionBy("node").orderBy(F.desc("reach"), "token")
    )
    postings = _store(
        postings.join(lines.select("node", "place"), "node").withColumn(
            "previous", prev_token
        )
    )
    join_condition = (
        F.expr(_TOKEN_JOIN_CONDITION)
        & _is_candidate_pair(bound)
        & F.expr("other.place < one.place")
    )
    group_keys = "token", F.expr("reach - size"), F.floor(2 * F.log2("size"))
    leader = F.min(
        F.struct("place", "node", "size", "reach", "parity", "half_parity")
    ).alias("leader")
    groups = postings.groupBy(*group_keys).agg(leader, F.count("*").alias("members"))
    leaders = groups.filter("members > 1").select("token", "leader.*")
    nearest = F.min_by(
        "other.node", F.expr("bit_count(one.parity ^ other.parity)")
    ).alias("earlier")
    leader_pairs = (
        postings.alias("one")
        .join(leaders.alias("other"), join_condition)
        .groupBy("one.node")
        .agg(nearest)
    )
    matched = _store(_verified(leader_pairs, lines, bound))

    # Skip pairs with the same previous token: its size limits are at least as wide, so they already joined on it.
    is_new_pair = F.expr("(one.previous = other.previous) IS NOT TRUE")
    unmatched = postings.join(matched, "node", "left_anti")
    candidates = unmatched.alias("one").join(
        postings.alias("other"), join_condition & is_new_pair
    )
    pairs = candidates.select(
        "one.node", F.col("other.node").alias("earlier")
    ).distinct()
    return matched.union(_verified(pairs, lines, bound))


def _get_retained_lines(texts: DataFrame, bound: JaccardBound) -> DataFrame:
    """Return the line ``numbers`` to retain for each ``document`` (a struct of id and text hash)."""
    sets = _deduplicate_token_sets(texts, bound)
    postings = _build_candidate_postings(sets, bound)
    lines = _lookup_lines(texts, sets.join(postings, "node", "left_semi"))
    duplicates = lines.join(
        _find_near_duplicate_sets(postings, lines, bound), "node", "left_semi"
    )
    line_refs = sets.select("id", "version", "number").unionByName(
        duplicates.selectExpr("place.id", "version", "place.number AS matched"),
        allowMissingColumns=True,
    )
    line_numbers = F.sort_array(
        F.array_except(F.collect_list("number"), F.collect_list("matched"))
    ).alias("numbers")
    # A document's sets are spread across all partitions, so partial aggregation before the shuffle would not help.
    retained = (
        line_refs.repartition("id", "version")
        .groupBy("id", "version")
        .agg(line_numbers)
    )
    return _store(
        retained.select(F.struct("id", "version").alias("document"), "numbers")
    )


def remove_similar_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    threshold: float = 0.8,
    least_words: int = 0,
) -> DataFrame:
    """Remove near-duplicates of earlier lines from ``text``, and add ``n_lines_removed``.

    Lines are split on line feeds and ordered by id, then by line number. Two lines are near-duplicates if their sets
    of lowercased words have a Jaccard similarity of at least ``threshold``. The earlier line counts even if it is
    itself removed. A document is dropped if it loses lines and is left with fewer than ``least_words`` words.

    Blank lines and null or empty texts are preserved. Rows with a null id are excluded from matching and left as is.
    Rows that share an id are all kept, and their lines with the same number tie, so neither counts as earlier. Other
    columns pass through, except that an existing ``n_lines_removed`` is overwritten. Empty input gives empty output.
    """
    texts = docs.select(named(doc_id).alias("id"), named(text).alias("text")).dropna()
    with tuned(docs.sparkSession, _HIGH_CARDINALITY_CONF):
        retained_lines = _get_retained_lines(texts, JaccardBound(threshold))
    is_eligible = named(doc_id).isNotNull() & named(text).isNotNull()
    temp_col = temp_column_name()
    annotated = with_lookup_columns(
        docs,
        F.struct(named(doc_id).alias("id"), F.xxhash64(named(text)).alias("version")),
        retained_lines,
        lambda match: {temp_col: F.coalesce(match["numbers"], F.array())},
    )

    def build_output_columns(lines: Column) -> dict[str, Column]:
        retained_text = F.array_join(
            F.transform(temp_col, lambda line_number: lines[line_number]), "\n"
        )
        return {
            text: F.when(is_eligible, retained_text).otherwise(named(text)),
            "n_lines_removed": F.when(is_eligible, F.size(lines) - F.size(temp_col))
            .otherwise(0)
            .cast("long"),
        }

    result = with_derived_columns(
        annotated, F.split(named(text), "\n"), build_output_columns
    ).drop(temp_col)
    if not least_words:
        return result
    should_keep = prevent_filter_pushdown(
        F.expr("n_lines_removed = 0") | has_min_words(named(text), least_words)
    )
    return result.withColumn(temp_col, should_keep).filter(temp_col).drop(temp_col)
