"""Mix sources to target weights using balanced sampling.

All documents in a source have the same expected number of copies. The integer part is always taken. The fractional
parts are inclusion probabilities, rounded by the cube method (Deville and Tillé, "Efficient balanced sampling", 2004):
a random walk that preserves the source's word and document counts. The flight phase runs on blocks of a source in
parallel, then repeats on their pooled undecided documents, leaving at most two per source for the landing phase.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.frames import temp_column_name, named, store, with_lookup_columns
from lakeloom.llm.words import word_count
from lakeloom.operators.ranking import sort_and_rank
from lakeloom.settings import SortKey

# Adds a ``weight`` column to a DataFrame that has one row per ``source``, with its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

_PROBABILITY_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. A budget of ``volume`` times the total word count is split across sources by weight.

    No document is sampled more than ``most_copies`` times, and a source's shortfall is redistributed to the others by
    weight. Each task holds about ``block_rows`` documents of a source at a time.
    """

    weigh: WeightFunction
    volume: float = 1.0
    most_copies: int = 1
    seed: int = 0
    block_rows: int = 512

    def __post_init__(self) -> None:
        if self.volume < 0 or self.most_copies < 1 or self.block_rows < 4:
            raise ValueError(
                "volume is at least 0, most_copies at least 1 and block_rows at least 4"
            )


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources get weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = sort_and_rank(sources, [SortKey("source", descending=False)], "rank")
        index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[index]
        ).drop("rank")

    return add_weights


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target``: split the word budget by weight, redistributing any excess over a source's limit."""
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    limit = (F.col("source_size") * config.most_copies).cast("double")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > limit
        totals = sources.agg(
            F.count_if(is_capped).alias("full"),
            (
                config.volume * F.sum("source_size")
                - F.sum(F.when(is_capped, limit).otherwise(0.0))
            ).alias("words"),
            F.sum(F.when(~is_capped, weight)).alias("weight"),
        ).first()
        if totals.full <= n_capped or not totals.weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, limit)
            )
        words_per_weight = totals.words / totals.weight
        n_capped = totals.full


def _compute_balancing_direction(sizes: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Return a direction for updating the probabilities that preserves the expected word and document counts.

    The first document's probability rises and the others compensate, weighted by their variance ``p * (1 - p)``, so
    that small documents are not forced to 0 or 1 to decide a large one.
    """
    if sizes[1] == sizes[-1]:
        return np.concatenate([[0.0, 1.0, -1.0], np.zeros(len(sizes) - 3)])
    var = probs[1:] * (1 - probs[1:])
    offsets = sizes - var @ sizes[1:] / var.sum()
    return np.concatenate(
        [
            [1.0],
            -var
            * (1 / var.sum() + offsets[0] * offsets[1:] / (var @ offsets[1:] ** 2)),
        ]
    )


def run_flight_phase(
    sizes: Sequence[int], probs: Sequence[float], rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most two probabilities to 0 or 1, preserving their expectations, sum and size-weighted sum.

    ``sizes`` must be in descending order. The largest undecided document is decided first, so those left are small.
    """
    sizes = np.array(sizes, float)
    probs = np.array(probs, float)
    while (
        len(
            undecided := np.flatnonzero(
                np.abs(probs - 0.5) < 0.5 - _PROBABILITY_TOLERANCE
            )
        )
        > 2
    ):
        current = probs[undecided]
        direction = _compute_balancing_direction(sizes[undecided], current)
        forward, backward = (
            1 / np.maximum(d / (1 - current), -d / current).max()
            for d in (direction, -direction)
        )
        probs[undecided] += direction * (
            forward if rng.random() * (forward + backward) < backward else -backward
        )
    rounded = (probs > 0.5).astype(float)
    rounded[undecided] = probs[undecided]
    return rounded


def land(probs: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Run the landing phase: round the last two probabilities by systematic sampling with a single random draw.

    This preserves each expectation while minimizing the probability of selecting both, which gives the lowest
    expected squared imbalance of any unbiased rounding.
    """
    rounded = probs.copy()
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    rounded[undecided] = np.diff(
        np.floor(np.cumsum(probs[undecided]) + rng.random()), prepend=0
    )
    return rounded


def _round_probabilities(units: DataFrame, config: MixConfig) -> DataFrame:
    """Round each ``chance`` to 0 or 1. ``at_most`` is an upper bound on the undecided units in the row's source."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("words", "descending"), ("draw", "ascending")])
        rng = np.random.default_rng(abs(block["draw"][0].as_py()))
        probs = run_flight_phase(
            block["words"].to_numpy(), block["chance"].to_numpy(), rng
        )
        if block["blocks"][0].as_py() == 1:
            probs = land(probs, rng)
        return block.set_column(
            block.schema.get_field_index("chance"),
            "chance",
            pa.array(probs, pa.float64()),
        )

    row_hash = F.xxhash64("key", "at_most", F.lit(config.seed))
    n_blocks = F.ceil(F.col("at_most") / config.block_rows)
    blocked = units.withColumns(
        {"draw": row_hash, "blocks": n_blocks, "block": F.pmod(row_hash, n_blocks)}
    )
    result = store(
        blocked.groupBy("source", "block").applyInArrow(sample_block, blocked.schema)
    )
    is_decided = F.col("chance").isin(0.0, 1.0)
    pending = result.filter(~is_decided).withColumn("at_most", 2 * F.col("blocks"))
    return (
        result
        if pending.isEmpty()
        else result.filter(is_decided).unionByName(
            _round_probabilities(pending, config)
        )
    )


def _key(doc_id: str, source: str, text: str) -> Column:
    return F.struct(
        named(doc_id).alias("id"),
        named(source).alias("source"),
        F.xxhash64(named(text)).alias("version"),
    )


def _sample_documents(
    docs: DataFrame, config: MixConfig, key: Column, text: str
) -> DataFrame:
    """Return one row per distinct ``key``, with the columns that :func:`plan_mix` adds."""
    doc_sizes = docs.select(key.alias("key"), word_count(named(text)).alias("size"))
    units = doc_sizes.groupBy("key", "size").agg(
        (F.count("*") * F.col("size")).alias("words")
    )
    units = store(units.withColumn("source", F.col("key.source")))
    sources = store(
        units.groupBy("source").agg(
            F.sum("words").alias("source_size"), F.count("*").alias("at_most")
        )
    )
    targets = _allocate_targets(store(config.weigh(sources)), config).select(
        "source", "source_size", "target", "at_most"
    )

    def build_sampling_columns(totals: Column) -> dict[str, Column]:
        rate = F.coalesce(
            F.try_divide(totals["target"], totals["source_size"]), F.lit(0.0)
        )
        source_columns = {name: totals[name] for name in targets.columns[1:]}
        return source_columns | {
            "certain": F.floor(rate),
            "chance": rate - F.floor(rate),
        }

    sampled = _round_probabilities(
        with_lookup_columns(units, F.col("source"), targets, build_sampling_columns),
        config,
    )
    copies = (F.col("certain") + F.col("chance")).cast("int")
    sampled_words = copies * F.col("size")
    return sampled.select(
        "key",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        sampled_words.alias("taken"),
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, ``copies``, and words sampled (``taken``).

    All documents in a source have exactly the same expected number of copies. A source's sampled word count differs
    from its target by less than one document, which is a small one unless a single document outweighs all the rest.
    The result is deterministic for the same rows and config, regardless of partitioning.

    All rows are kept, and empty input gives empty output. A null text has size 0, a null source is its own group, and
    a source with no words or no weight contributes nothing. Ids may be null or duplicated; rows with the same id,
    source and text are sampled as one document. Input columns with the same names as the added ones are overwritten.
    """
    key = _key(doc_id, source, text)
    plan = _sample_documents(docs, config, key, text)
    return with_lookup_columns(
        docs, key, plan, lambda match: {name: match[name] for name in plan.columns[1:]}
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return each row as many times as :func:`plan_mix` samples it, preserving the input schema."""
    key = _key(doc_id, source, text)
    copies_col = temp_column_name()
    plan = _sample_documents(docs, config, key, text).select("key", "copies")
    annotated = with_lookup_columns(
        docs, key, plan, lambda match: {copies_col: match["copies"]}
    )
    return annotated.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
    ).drop(copies_col)
