"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings.

1. Prune documents with enough unique shingles to fill a prefix, as they cannot match. This removes most of a corpus.
2. Deduplicate the remaining documents by shingle set.
3. Generate candidate pairs that share a prefix token in ascending document frequency order and pass the length and
   positional filters in that ordering.
4. Require a shared prefix token in each of several independent hash orderings (Rong et al., "Efficient and
   scalable processing of string similarity join", 2013). Only then fetch and compare the full sets.

Shingles are represented by 64-bit hashes throughout. The filters have no false negatives, and no bucket is capped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.frames import temp_column_name, map_texts, named, store
from lakeloom.llm.similarity import JaccardBound
from lakeloom.llm.words import hash_ngrams, hash_words
from lakeloom.operators.graphs import connected_components
from lakeloom.operators.joins import join_lookup

# Width of the hash range whose shingles are counted in step 1, as a multiple of the prefix width.
_SCREEN_WIDTH = 1.4
# Stop hub passes when at most this many comparisons per posting remain, or a pass leaves over this fraction of them.
_COMPARISONS_PER_POSTING, _STALLED = 16, 0.8


def shingle_hashes(data: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes of ASCII-lowercased text. Text under ``width`` words is one shingle."""
    word_hashes = hash_words(data.lower().split())
    shingles = np.sort(
        hash_ngrams(word_hashes, max(1, min(width, len(word_hashes)))).view(np.int64)
    )
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def _count_unshared_shingles(
    texts_df: DataFrame, width: int, bound: JaccardBound
) -> DataFrame:
    """Return a lower bound on the number of shingles unique to each row, skipping duplicate ids.

    Counting only the low end of the hash range across all documents is enough to prune mostly unique documents.
    """
    hash_cutoff = int(min(1.0, _SCREEN_WIDTH * (1 - bound.threshold)) * 2**64) - 2**63

    def get_leading_shingles(data: bytes) -> np.ndarray:
        shingles = shingle_hashes(data, width)
        return shingles[shingles < hash_cutoff]

    shingles = map_texts(F.col("text"), "array<long>", lambda: get_leading_shingles)
    postings_df = texts_df.select("id", F.explode_outer(shingles).alias("token"))
    token_counts_df = (
        postings_df.filter("token IS NOT NULL")
        .groupBy("token")
        .agg(F.min("id").alias("id"), F.count("*").alias("n"))
    )
    tagged_df = (
        token_counts_df.filter("n = 1")
        .select("id", F.lit(False).alias("is_row"))
        .union(texts_df.select("id", F.lit(True)))
    )
    is_row = F.col("is_row")
    counts_df = tagged_df.groupBy("id").agg(
        F.count_if(is_row).alias("rows"), F.count_if(~is_row).alias("unshared")
    )
    return counts_df.filter("rows = 1").drop("rows")


@dataclass(frozen=True)
class _ShingleIndex:
    bound: JaccardBound
    members: DataFrame  # id, size, digest: one row per document; digest is null if the document cannot match
    sets: DataFrame  # node, digest, first_id, size, shingles, prefixes: one row per distinct candidate set
    postings: DataFrame  # token, node, size, rest: prefix tokens in frequency order, excluding unshared tokens

    def _attach(self, pairs_df: DataFrame, column: str) -> DataFrame:
        for side in ("one", "other"):
            pairs_df = pairs_df.join(
                self.sets.select("node", column).toDF(side, f"{side}_{column}"), side
            )
        return pairs_df

    def verified(self, candidates_df: DataFrame) -> DataFrame:
        """Return node pairs that pass the hash prefix filters and the similarity threshold, with both shingle sets."""
        pairs_df = candidates_df.toDF("a", "b").select(
            F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other")
        )
        all_prefixes_overlap = F.forall(
            F.zip_with("one_prefixes", "other_prefixes", F.arrays_overlap), lambda x: x
        )
        filtered_df = (
            self._attach(pairs_df.distinct(), "prefixes")
            .filter(all_prefixes_overlap)
            .select("one", "other")
        )
        return self._attach(filtered_df, "shingles").filter(
            self.bound.similar(F.col("one_shingles"), F.col("other_shingles"))
        )


def _build_index(
    texts_df: DataFrame, width: int, threshold: float, orders: int
) -> _ShingleIndex:
    if width < 1 or orders < 2:
        raise ValueError(
            "A shingle has at least one word, and filtering takes at least two orders"
        )
    bound = JaccardBound(threshold)

    def build_shingle_set(data: bytes) -> tuple[bytes, np.ndarray]:
        shingles = shingle_hashes(data, width)
        return xxhash.xxh3_128_digest(shingles.tobytes()), shingles

    unshared_df = store(_count_unshared_shingles(texts_df, width, bound))
    shingled_df = texts_df.join(unshared_df, "id", "left").select(
        "id",
        "unshared",
        map_texts(
            F.col("text"),
            "digest binary, shingles array<long>",
            lambda: build_shingle_set,
        ).alias("set"),
    )
    size = F.size("set.shingles")
    is_candidate = (size > 0) & (
        F.coalesce("unshared", F.lit(0)) < bound.prefix_length(size)
    )
    members_df = store(
        shingled_df.select(
            "id", size.alias("size"), F.when(is_candidate, F.col("set")).alias("set")
        ).select("id", "size", "set.digest", "set.shingles")
    )

    def build_prefix(order: int):
        ranks = F.transform("shingles", lambda shingle: F.hash(shingle, F.lit(order)))
        return F.slice(F.sort_array(ranks), 1, bound.prefix_length(F.col("size")))

    sets_df = store(
        members_df.filter("digest IS NOT NULL")
        .groupBy("digest", "size")
        .agg(F.min("id").alias("first_id"), F.first("shingles").alias("shingles"))
        .withColumn("prefixes", F.array(*map(build_prefix, range(1, orders))))
        .withColumn("node", F.monotonically_increasing_id())
    )

    tokens_df = sets_df.select(F.explode("shingles").alias("token"), "node", "size")
    frequencies_df = store(
        tokens_df.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    frequency_desc_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), F.desc("token")
    )
    postings_df = (
        tokens_df.join(frequencies_df, "token")
        .select(
            "token",
            "node",
            "size",
            F.row_number().over(frequency_desc_window).alias("rest"),
        )
        .filter(F.col("rest") >= bound.least_overlap(F.col("size")))
    )
    return _ShingleIndex(
        bound, members_df.drop("shingles"), sets_df, store(postings_df)
    )


def _merge_components(groups_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Merge the groups connected by ``edges_df`` and return the updated ``group`` of each ``node``."""
    for side in ("one", "other"):
        edges_df = edges_df.join(groups_df.toDF(side, f"{side}_group"), side)
    edges_df = store(edges_df.select("one_group", "other_group"))
    if edges_df.isEmpty():
        return groups_df
    mapping_df = connected_components(edges_df).toDF("group", "merged")
    return store(
        join_lookup(groups_df, mapping_df, ["group"]).select(
            "node", F.coalesce("merged", "group").alias("group")
        )
    )


def _filter_active_postings(
    postings_df: DataFrame, groups_df: DataFrame, bound: JaccardBound
) -> DataFrame:
    """Keep postings that could still connect groups. ``outsider`` flags those outside their token's largest group."""
    grouped_df = postings_df.select("token", "node", "size", "rest").join(
        groups_df, "node"
    )
    group_stats_df = grouped_df.groupBy("token", "group").agg(
        F.count("*").alias("members"), F.min("size").alias("least_size")
    )
    buckets_df = group_stats_df.groupBy("token").agg(
        F.max(F.struct("members", "group"))["group"].alias("largest"),
        F.sum("members").alias("bucket_size"),
        F.min("least_size").alias("least_size"),
        F.count("*").alias("groups"),
    )
    return store(
        join_lookup(grouped_df, buckets_df.filter("groups > 1"), ["token"], "inner")
        .filter(bound.suffices(F.col("rest"), F.col("size"), F.col("least_size")))
        .select(
            "token",
            "node",
            "size",
            "rest",
            "group",
            "bucket_size",
            F.expr("group != largest").alias("outsider"),
        )
    )


def _find_connected_components(index: _ShingleIndex) -> DataFrame:
    """Return the connected component (``group``) of each ``node``, without comparing sets that are already connected.

    Sets that share a token are first compared with a single hub set, which connects a cluster of near-duplicates with
    one comparison per member. Each set still outside the token's largest group is then compared with all sets in other
    groups that share the token.
    """
    groups_df = index.sets.select("node", F.col("node").alias("group"))
    postings_df = index.postings.withColumns(
        {"group": F.col("node"), "outsider": F.lit(True)}
    )
    prev_comparisons = math.inf
    for iteration in count():
        # The first hub is the set with the smallest fraction of shingles before the token; later ones are hash-sampled.
        rank = (
            F.xxhash64("node", F.lit(iteration))
            if iteration
            else -F.col("rest") / F.col("size")
        )
        hub = F.min(
            F.struct(rank.alias("rank"), "node", "size", "rest", "group")
        ).alias("hub")
        hubs_df = postings_df.filter("outsider").groupBy("token").agg(hub)
        joined_df = join_lookup(postings_df, hubs_df, ["token"], "inner").alias("own")
        hub_candidates_df = joined_df.filter(
            F.expr("own.group != hub.group") & index.bound.may_match("own", "hub")
        )
        groups_df = _merge_components(
            groups_df, index.verified(hub_candidates_df.select("own.node", "hub.node"))
        )
        postings_df = _filter_active_postings(
            joined_df.filter("own.node != hub.node"), groups_df, index.bound
        )
        remaining_comparisons, num_postings = postings_df.agg(
            F.sum(F.expr("if(outsider, bucket_size, 0)")), F.count("*")
        ).first()
        if not remaining_comparisons:
            return groups_df
        if (
            remaining_comparisons <= _COMPARISONS_PER_POSTING * num_postings
            or remaining_comparisons > _STALLED * prev_comparisons
        ):
            break
        prev_comparisons = remaining_comparisons

    join_cond = F.expr(
        "one.token = other.token AND one.group != other.group"
    ) & index.bound.may_match("one", "other")
    candidates_df = (
        postings_df.filter("outsider")
        .alias("one")
        .join(postings_df.alias("other"), join_cond)
    )
    return _merge_components(
        groups_df, index.verified(candidates_df.select("one.node", "other.node"))
    )


def _select_texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return df.select(named(id_col).alias("id"), named(text_col).alias("text"))


def jaccard_components(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    threshold: float = 0.75,
    orders: int = 3,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.
    ``orders`` is the number of global orderings used to filter candidates; it affects performance but not the result.

    Null texts and texts without words have no shingles and no matches. Rows with duplicate ids are evaluated
    independently. Rows with null ids match normally but never label a component: ``component_id`` is null if the
    component has only null ids. Other columns are ignored, and empty input gives empty output.
    """
    index = _build_index(_select_texts(df, id_col, text_col), width, threshold, orders)
    grouped_df = index.sets.select("node", "digest", "first_id").join(
        _find_connected_components(index), "node"
    )
    labels_df = grouped_df.groupBy("group").agg(F.min("first_id").alias("component_id"))
    components_df = join_lookup(grouped_df, labels_df, ["group"], "inner").select(
        "digest", "component_id"
    )
    labeled_df = join_lookup(index.members, components_df, ["digest"], "inner")
    singletons_df = index.members.filter("digest IS NULL").withColumn(
        "component_id", F.col("id")
    )
    return labeled_df.unionByName(singletons_df).select(
        F.col("id").alias(id_col),
        F.col("size").cast("long").alias("n_shingles"),
        "component_id",
    )


def jaccard_pairs(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    threshold: float = 0.75,
    orders: int = 3,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and a mapping from each document to its set.

    Each set is represented by its smallest document id. The first DataFrame has ``one_id`` < ``other_id`` and their
    ``similarity``; the second has each row's id and ``representative_id``. Arguments and edge cases are the same as in
    :func:`jaccard_components`, which stays linear where large near-duplicate clusters make this result quadratic.
    """
    index = _build_index(_select_texts(df, id_col, text_col), width, threshold, orders)
    join_cond = F.expr(
        "one.token = other.token AND one.node < other.node"
    ) & index.bound.may_match("one", "other")
    candidates_df = index.postings.alias("one").join(
        index.postings.alias("other"), join_cond
    )
    pairs_df = index.verified(candidates_df.select("one.node", "other.node"))
    for side in ("one", "other"):
        pairs_df = pairs_df.join(
            index.sets.select("node", "first_id").toDF(side, f"{side}_id"), side
        )
    shingle_cols = "one_shingles", "other_shingles"
    sorted_ids = F.array_sort(F.array("one_id", "other_id"))
    similarity = F.size(F.array_intersect(*shingle_cols)) / F.size(
        F.array_union(*shingle_cols)
    )
    members_df = join_lookup(
        index.members, index.sets.select("digest", "first_id"), ["digest"]
    )
    return (
        pairs_df.select(
            sorted_ids[0].alias("one_id"),
            sorted_ids[1].alias("other_id"),
            similarity.alias("similarity"),
        ),
        members_df.select(
            F.col("id").alias(id_col),
            F.coalesce("first_id", "id").alias("representative_id"),
        ),
    )


def drop_near_duplicates(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_components` component, preserving all columns.

    Rows that share an id are kept or dropped together, and are kept if any of them has the smallest id in its
    component. Rows with a null id or no words are always kept.
    """
    components_df = jaccard_components(
        _select_texts(df, id_col, text_col), "id", "text", width, threshold
    )
    drop_id_col = temp_column_name()
    duplicates_df = (
        components_df.groupBy("id")
        .agg(F.every(F.expr("id != component_id")).alias("later"))
        .filter("later")
    )
    return df.join(
        store(duplicates_df.select(F.col("id").alias(drop_id_col))),
        named(id_col) == F.col(drop_id_col),
        "left_anti",
    )
