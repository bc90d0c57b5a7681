"""Byte-level BPE tokenization with tiktoken and a rank file. Neither encoding nor decoding requires a shuffle."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from lakeloom.lake import storage
from lakeloom.llm.frames import map_texts, map_values, named, with_derived_columns

# The GPT-2 pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARACTERS = 32_768

# SPLIT_PATTERN never matches or looks ahead across a transition from a visible character to whitespace, or from a
# letter or digit to punctuation. The listed letters (Latin, kana, Han) are letters in every Unicode version.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=[\p{L}\p{N}\p{P}\p{S}])[ \t\r\n]|(?<=[0-9A-Za-zぁ-ゔァ-ヺ一-龥])\p{P}"
)
# Unicode whitespace, which is the same in every Unicode version. tiktoken's regex engine uses one stack entry per
# character in a whitespace run and fails at one million.
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def split_at_safe_boundaries(
    text: str, chunk_characters: int = CHUNK_CHARACTERS
) -> Iterator[str]:
    """Split text at the first safe boundary after every ``chunk_characters`` characters, preserving tokenization."""
    start = 0
    while len(text) - start > chunk_characters and (
        boundary := _SAFE_BOUNDARY.search(text, start + chunk_characters)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class ByteCodec:
    """A tokenizer built from a rank file, where each line holds a base64-encoded token and its rank."""

    def __init__(
        self, rank_data: bytes, chunk_characters: int = CHUNK_CHARACTERS
    ) -> None:
        pairs = (line.split() for line in rank_data.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._chunk_characters = chunk_characters
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._long_space = regex.compile(
            rf"(?<!{_SPACE})({_SPACE}{{{chunk_characters},}})(?={_SPACE}|\Z)"
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _unsplitting(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encode_chunk(self, chunk: str) -> Iterator[list[int]]:
        """Encode a chunk, skipping pre-tokenization for very long whitespace runs, whose matches are already known."""
        parts = (
            self._long_space.split(chunk)
            if len(chunk) > self._chunk_characters
            else [chunk]
        )
        for i, part in enumerate(parts):
            yield (self._unsplitting if i % 2 else self._splitting).encode_ordinary(
                part
            )

    def encode(self, data: bytes) -> np.ndarray:
        chunks = split_at_safe_boundaries(
            data.decode(errors="replace"), self._chunk_characters
        )
        return np.concatenate(
            [
                np.array(ids, np.int32)
                for chunk in chunks
                for ids in self._encode_chunk(chunk)
            ]
        )

    def decode(self, ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        try:
            return self._splitting.decode_bytes(ids.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None


def _make_codec_factory(df: DataFrame, rank_file: str) -> Callable[[], ByteCodec]:
    """Return a codec factory. The rank file is read once and broadcast, so executors need no local copy."""
    ranks_broadcast = df.sparkSession.sparkContext.broadcast(
        b"".join(storage.read_chunks(rank_file))
    )
    return lambda: ByteCodec(ranks_broadcast.value)


def encode_texts(df: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Tokenize each full text into a ``token_ids`` column. Special token strings are treated as ordinary text.

    All rows are preserved, including duplicates, and empty input gives empty output. Null and empty texts produce no
    ids, and invalid UTF-8 is decoded as U+FFFD. An existing ``token_ids`` column is replaced.
    """
    codec_factory = _make_codec_factory(df, rank_file)
    return df.withColumn(
        "token_ids",
        map_texts(named(text_col), "array<int>", lambda: codec_factory().encode),
    )


def decode_ids(df: DataFrame, rank_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Decode token id arrays into a ``decoded`` column of raw bytes, which may start or end mid-character.

    All rows are preserved, including duplicates. The result is null if the array is null or contains a null or unknown
    id. An existing ``decoded`` column is replaced.
    """
    codec_factory = _make_codec_factory(df, rank_file)

    def make_decoder() -> Callable[[pa.Array], list[bytes | None]]:
        decode = codec_factory().decode
        return lambda batch: [decode(ids.values) for ids in batch]

    return df.withColumn("decoded", map_values(named(ids_col), "binary", make_decoder))


def encode_and_decode(
    df: DataFrame, rank_file: str, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids`, using one Python worker per task instead of two."""
    codec_factory = _make_codec_factory(df, rank_file)

    def make_round_trip_func() -> Callable[[bytes], tuple[np.ndarray, bytes | None]]:
        codec = codec_factory()
        return lambda data: (ids := codec.encode(data), codec.decode(pa.array(ids)))

    round_trip = map_texts(
        named(text_col), "token_ids array<int>, decoded binary", make_round_trip_func
    )
    return with_derived_columns(
        df,
        round_trip,
        lambda result: {name: result[name] for name in ("token_ids", "decoded")},
    )
