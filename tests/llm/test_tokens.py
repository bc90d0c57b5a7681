"""Tests comparing token counts and byte-level BPE with reference tokenizer libraries run on unchunked texts."""

import base64
import hashlib
import struct
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from lakeloom.llm import jobs
from lakeloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteCodec,
    decode_ids,
    encode_texts,
    split_at_safe_boundaries,
)
from lakeloom.llm.token_counts import UnigramCounter, count_tokens, get_piece_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import row_multiset, final_plan, make_df, table_rows

# Appending these bytes to a SentencePiece model sets the model type in its trainer spec to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def rank_file():
    return jobs.tokenizer_file(jobs.RANK_FILE)


@pytest.fixture(scope="module")
def model_file():
    return jobs.tokenizer_file(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def whole_text_encoder(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def eager_codec(rank_file):
    return ByteCodec(Path(rank_file).read_bytes(), chunk_characters=2)


def unigram_model(scores, byte_fallback):
    special_tokens = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256 * byte_fallback)),
    ]
    return Unigram(
        [*((token, 0.0) for token in special_tokens), *scores.items()], 0, byte_fallback
    )


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=3),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=15,
    ),
    st.text("abé▁", max_size=14),
    st.booleans(),
)
def test_counts_match_unigram_tokenizer_with_tied_scores(scores, text, byte_fallback):
    assert UnigramCounter(scores, byte_fallback).count(text) == len(
        unigram_model(scores, byte_fallback).tokenize(text)
    )


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1, "b": -1, "cde": -2, "abcd": -3, "e": -1}
    assert UnigramCounter(scores, byte_fallback=False).count("abcde") == 3


def test_document_token_counts_match_reference(spark, sample_dir, model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    tokenizer = unigram_model(get_piece_scores(model), byte_fallback=True)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 50_000,
        generate_prose(0, 20_000),
        *(row["text"] for row in table_rows(sample_dir, "documents")),
    ]
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, texts), "n_tokens"), model_file
    )
    assert row_multiset(counts_df.select("doc_id", "n_tokens")) == row_multiset(
        enumerate(
            len(tokenizer.tokenize(model.normalize(text or ""))) for text in texts
        )
    )
    assert "Exchange" not in final_plan(jobs.document_token_counts(spark, sample_dir))
    assert count_tokens(documents(spark, []), model_file).isEmpty()


def test_counts_match_sentencepiece_in_unigram_mode(sample_dir, model_file):
    # SentencePiece sums in float32, so this model's -1e9 score for bare spaces makes all other scores round away.
    patched_proto = (
        Path(model_file)
        .read_bytes()
        .replace(struct.pack("<f", -1e9), struct.pack("<f", -32_000))
    )
    model = sentencepiece.SentencePieceProcessor(
        model_proto=patched_proto + UNIGRAM_TRAINER_SPEC
    )
    counter = UnigramCounter(get_piece_scores(model), byte_fallback=True)
    for text in (
        *EDGE_CASE_TEXTS[1:],
        generate_prose(0, 20_000),
        *(row["text"] for row in table_rows(sample_dir, "documents")),
    ):
        assert counter.count(model.normalize(text)) == len(model.encode(text))


@settings(max_examples=600, deadline=None)
@given(
    text=st.text("ast'rel 1\n\t.,。東\u00a0\x85\u180e\u3000\x1c\u0301😀", max_size=40)
    | st.text(max_size=20)
)
def test_splitting_at_every_safe_boundary_preserves_token_ids(
    eager_codec, whole_text_encoder, text
):
    assert eager_codec.encode(text.encode()).tolist() == whole_text_encoder(text)


def test_new_unicode_letters_tokenize_consistently_in_short_and_long_texts(
    rank_file, whole_text_encoder
):
    codec = ByteCodec(Path(rank_file).read_bytes())
    for text in (
        "\U00033479's" + filler * count + "'s"
        for filler in ("ab1", " \u3000\n")
        for count in (33, 23_333)
    ):
        assert codec.encode(text.encode()).tolist() == whole_text_encoder(text)


def test_long_texts_are_chunked_even_without_spaces():
    assert max(map(len, split_at_safe_boundaries("東京です。" * 1000, 100))) < 110


def test_edge_case_and_long_texts_round_trip(spark, rank_file, whole_text_encoder):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(1, 60_000),
        "東京です。" * 20_000,
        "ab" * 40_000,
    ]
    encoded_df = encode_texts(
        with_clashing_columns(documents(spark, texts), "token_ids", "decoded"),
        rank_file,
    )
    for row in decode_ids(encoded_df, rank_file).collect():
        assert (
            row.token_ids == whole_text_encoder(row.text or "")
            and row.decoded == (row.text or "").encode()
        )
    assert decode_ids(
        encode_texts(documents(spark, []), rank_file), rank_file
    ).isEmpty()


def test_very_long_whitespace_run_round_trips(spark, rank_file):
    text = " " * 1_200_000 + "x"
    assert (
        decode_ids(encode_texts(documents(spark, [text]), rank_file), rank_file)
        .first()
        .decoded
        == text.encode()
    )


def test_decoding_returns_raw_bytes_or_null_for_invalid_ids(
    spark, rank_file, whole_text_encoder
):
    ids = whole_text_encoder("𓀀")
    df = make_df(
        spark,
        "n int, token_ids array<long>",
        enumerate([ids[:1], ids[1:], None, [1, None], [99_999], [-1]]),
    )
    first, rest, *invalid = (
        row.decoded for row in decode_ids(df, rank_file).orderBy("n").collect()
    )
    assert first and rest and first + rest == "𓀀".encode() and invalid == [None] * 4


def test_document_digests_match_reference(spark, sample_dir, whole_text_encoder):
    def build_expected_row(row):
        ids = whole_text_encoder(row["text"] or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"] or "")
        )
        return row["doc_id"], len(ids), *digests

    assert row_multiset(jobs.document_encodings(spark, sample_dir)) == row_multiset(
        map(build_expected_row, table_rows(sample_dir, "documents"))
    )
