"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces that end at each character. The Viterbi recurrence then
tracks only the best score and that path's token count, so no lattice or backtracking is needed.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Callable, Mapping
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from lakeloom.lake import storage
from lakeloom.llm.frames import map_texts, named

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 64


class UnigramCounter:
    """Count the pieces in the best segmentation of normalized text, given the score of each piece.

    Ties go to the path with the longest last piece, as in SentencePiece and Hugging Face tokenizers; scores are
    summed in double precision. An out-of-vocabulary character can also be matched as unknown. With ``byte_fallback``
    it counts as one token per UTF-8 byte; otherwise consecutive unknown characters count as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, False))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown = (1, min(scores.values()) - UNKNOWN_PENALTY, True)
        self._byte_fallback = byte_fallback
        # If no piece spans a word boundary, each word can be segmented independently.
        word_boundary = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
        split_by_word = SPACE_MARK in scores and not any(
            map(word_boundary.search, scores)
        )
        self._split = re.compile(
            f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+"
            if split_by_word
            else "(?s).+"
        ).findall
        self._cached = lru_cache(_WORD_CACHE_SIZE)(self._viterbi)

    def count(self, text: str) -> int:
        words = self._split(text)
        if max(map(len, words), default=0) <= _MAX_CACHED_WORD_LENGTH:
            return sum(map(self._cached, words))
        return sum(
            (self._cached if len(word) <= _MAX_CACHED_WORD_LENGTH else self._viterbi)(
                word
            )
            for word in words
        )

    def _viterbi(self, word: str) -> int:
        # Matches are ordered by end position, then longest first, so only a strictly better score may replace a path.
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            unknown_matches = (
                (index, self._unknown)
                for index, char in enumerate(word)
                if char not in self._characters
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
        # Index i holds the best path ending at character i, and index -1 holds the empty path.
        best_scores = [-math.inf] * len(word) + [0.0]
        token_counts = [0] * (len(word) + 1)
        last_unknown_end = None
        for end, (length, score, is_unknown) in matches:
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                best_scores[end] = score
                if is_unknown:
                    added_tokens = (
                        len(word[end].encode())
                        if self._byte_fallback
                        else last_unknown_end != prev_end
                    )
                    token_counts[end], last_unknown_end = (
                        token_counts[prev_end] + added_tokens,
                        end,
                    )
                else:
                    token_counts[end] = token_counts[prev_end] + 1
        return token_counts[len(word) - 1]


def get_piece_scores(model: sentencepiece.SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each vocabulary piece, excluding control, unknown, unused and byte pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    )
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, the length of the best unigram segmentation of each full text, without a shuffle.

    ``model_file`` is a SentencePiece model that provides the normalization, pieces and scores. Other model types are
    treated as unigram models, so the counts can differ from those of their native algorithm.

    All rows are kept, including duplicates. Null and empty texts have 0 tokens, and invalid UTF-8 is decoded as
    U+FFFD. An existing ``n_tokens`` column is overwritten, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        b"".join(storage.read_chunks(model_file))
    )

    def make_counter() -> Callable[[bytes], int]:
        model = sentencepiece.SentencePieceProcessor(model_proto=broadcast_model.value)
        counter = UnigramCounter(
            get_piece_scores(model),
            byte_fallback=model.is_byte(model.piece_to_id("<0x00>")),
        )
        return lambda data: counter.count(
            model.normalize(data.decode(errors="replace"))
        )

    return docs.withColumn("n_tokens", map_texts(named(text_col), "long", make_counter))
