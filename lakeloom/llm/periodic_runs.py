"""Detect periodic runs (tandem repeats) of words in a text and collapse each to a single period.

Suffixes are sorted, and adjacent ones are merged with union-find in descending order of longest common prefix (LCP)
length, as in Kruskal's algorithm. Each set keeps its positions sorted. When a union at LCP length L makes two positions
adjacent that are q <= L apart, the text from the first has period q for exactly q + L words. There is no shorter
period, since its second repetition would have joined the set earlier and would start between the two.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections.abc import Iterator, Sequence
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.frames import map_texts, named, with_derived_columns
from lakeloom.llm.words import WORD_PATTERN

_RESULT_SCHEMA = (
    "runs array<struct<start long, length long, period long>>, collapsed binary"
)
_WORD_REGEX = re.compile(WORD_PATTERN.encode())
_BLOCK_POSITIONS = 1024
_first = itemgetter(0)


class Run(NamedTuple):
    """A periodic run's 0-based start, length and smallest period, all measured in words."""

    start: int
    length: int
    period: int


def rank_suffixes(words: np.ndarray, min_lcp: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's sort rank, and the suffixes that may share a prefix of ``min_lcp`` words with another.

    Uses prefix doubling, re-sorting only the suffixes that are still tied after each pass.
    """
    ranks = np.append(np.zeros(len(words), np.int64), -1)
    tied = np.arange(len(words))
    keys = words
    prefix_length = 1
    candidates = tied
    while len(tied):
        order = keys.argsort()
        tied, keys = tied[order], keys[order]
        prev_ranks = ranks[tied]
        group_start = keys.searchsorted(keys)
        ranks[tied] = prev_ranks + group_start - prev_ranks.searchsorted(prev_ranks)
        tied = tied[np.bincount(group_start)[group_start] > 1]
        if prefix_length <= min_lcp:
            candidates = tied
        keys = ranks[tied] * len(ranks) + ranks[tied + prefix_length]
        prefix_length = 2 * prefix_length
    return ranks[:-1], np.sort(candidates)


def _iter_adjacent_suffixes(
    words: list[int], min_lcp: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the LCP length and positions of suffixes adjacent in sort order whose LCP is at least ``min_lcp``."""
    ranks, candidates = rank_suffixes(np.array(words, np.int64), min_lcp)
    candidates = candidates[ranks[candidates] > 0]
    if not len(candidates):
        return
    padded_words, match_end = [*words, -1], 0
    # In text order the match end never decreases (Kasai et al., 2001), so computing all LCPs takes linear time.
    for position, neighbour in zip(
        candidates.tolist(), ranks.argsort()[ranks[candidates] - 1].tolist()
    ):
        lcp = max(0, match_end - position)
        while padded_words[position + lcp] == padded_words[neighbour + lcp]:
            lcp += 1
        match_end = position + lcp
        if lcp >= min_lcp:
            yield lcp, position, neighbour


def _insert_sorted(blocks: list[list[int]], position: int) -> tuple[float, float]:
    """Insert a position into a sorted set stored in small blocks, and return its predecessor and successor."""
    block_idx = bisect(blocks, position, 1, key=_first) - 1
    block = blocks[block_idx]
    offset = bisect(block, position)
    predecessor = block[offset - 1] if offset else -math.inf
    successor = (
        block[offset]
        if offset < len(block)
        else blocks[block_idx + 1][0] if block_idx + 1 < len(blocks) else math.inf
    )
    block.insert(offset, position)
    if len(block) > 2 * _BLOCK_POSITIONS:
        blocks[block_idx : block_idx + 1] = (
            block[:_BLOCK_POSITIONS],
            block[_BLOCK_POSITIONS:],
        )
    return predecessor, successor


class SuffixUnionFind:
    """Union-find over suffix positions that keeps the members of each set sorted."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}
        self._members: dict[int, tuple[int, list[list[int]]]] = {}

    def _take_class(self, position: int) -> tuple[int, list[list[int]], int]:
        while position in self._parents:
            position = self._parents[position]
        return *(self._members.pop(position, None) or (1, [[position]])), position

    def unite(self, left: int, right: int, max_gap: int) -> list[tuple[int, int]]:
        """Merge the smaller set into the larger, and return newly adjacent positions at most ``max_gap`` apart."""
        (child_size, child_blocks, child), (root_size, root_blocks, root) = sorted(
            (self._take_class(left), self._take_class(right))
        )
        self._parents[child], self._members[root] = root, (
            child_size + root_size,
            root_blocks,
        )
        child_positions = [-math.inf, *chain.from_iterable(child_blocks), math.inf]
        pairs = []
        for prev_position, position, next_position in zip(
            child_positions, child_positions[1:], child_positions[2:]
        ):
            predecessor, successor = _insert_sorted(root_blocks, position)
            if predecessor > prev_position and position - predecessor <= max_gap:
                pairs.append((predecessor, position))
            if successor < next_position and successor - position <= max_gap:
                pairs.append((position, successor))
        return pairs


def periodic_runs(
    words: Sequence[bytes], min_words: int, least_turns: int
) -> list[Run]:
    """Return maximal runs of at least ``min_words`` words and ``least_turns`` periods, sorted by start, then period."""
    word_ids = dict(zip(words, range(len(words))))
    min_lcp = max(1, min_words - min_words // least_turns)
    union_find, runs = SuffixUnionFind(), []
    for lcp, left, right in sorted(
        _iter_adjacent_suffixes(list(map(word_ids.get, words)), min_lcp), reverse=True
    ):
        for start, repeat_start in union_find.unite(
            left, right, lcp // (least_turns - 1)
        ):
            # Shifted pairs rediscover the same run; only the pair that cannot be extended left marks its start.
            is_left_maximal = start == 0 or words[start - 1] != words[repeat_start - 1]
            if is_left_maximal and repeat_start - start + lcp >= min_words:
                runs.append(
                    Run(start, repeat_start - start + lcp, repeat_start - start)
                )
    return sorted(runs, key=lambda run: (run.start, run.period))


def _remove_repetitions(text: bytes, runs: Sequence[Run]) -> bytes:
    word_ends = [word.end() for word in _WORD_REGEX.finditer(text)]
    drop_ranges = sorted(
        (word_ends[run.start + run.period - 1], word_ends[run.start + run.length - 1])
        for run in runs
    )
    segments, offset = [], 0
    for start, end in drop_ranges:
        segments.append(text[offset:start])
        offset = max(offset, end)
    return b"".join([*segments, text[offset:]])


def collapse_runs(
    docs: DataFrame, text: str = "text", min_words: int = 24, least_turns: int = 3
) -> DataFrame:
    """Add each full text's ``runs`` (see :class:`Run`), sorted by start, then period, and the ``collapsed`` text.

    A run spans at least ``min_words`` words and ``least_turns`` full periods, and cannot be extended either way.
    Runs may overlap and nest. Words are compared exactly, not by hash. A word and its leading whitespace are removed
    if the word is in any run past that run's first period; all other text is unchanged. There is no shuffle, and a
    task's memory use grows only with its longest text.

    Rows are processed independently, so ids may be null or duplicated, and empty input gives empty output. Null and
    empty texts have no runs and are unchanged. Existing ``runs`` and ``collapsed`` columns are overwritten.
    """
    if min_words < 2 or least_turns < 2:
        raise ValueError("A run has at least two words and two turns")

    def collapse_text(data: bytes) -> tuple[list[Run], bytes | None]:
        runs = periodic_runs(data.split(), min_words, least_turns)
        return runs, _remove_repetitions(data, runs) if runs else None

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "runs": result["runs"],
            "collapsed": F.coalesce(result["collapsed"].cast("string"), named(text)),
        }

    return with_derived_columns(
        docs,
        map_texts(named(text), _RESULT_SCHEMA, lambda: collapse_text),
        build_columns,
    )


def get_most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio (compared exactly), or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)
