"""Tests comparing byte-pair encoding with tiktoken and sequence packing with the tokenizers library."""

import hashlib
import random
import zlib
from itertools import groupby

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from fareloom.llm import bpe, queries
from fareloom.llm.fragments import ID_TYPE, SPLIT_PATTERN, tokenizer_file
from fareloom.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
)

_TEXT_FRAGMENTS = [
    *"abst'19.,-!_é中😀\n\t\r\x0b\x1c\x85\u00a0\u2028\u0301²",
    " ",
    " ",
    " ",
    "ll",
    "re",
    "the",
    "aa",
]
FUZZ_TEXTS = [
    "".join(random.Random(seed).choices(_TEXT_FRAGMENTS, k=seed % 40))
    for seed in range(3000)
]


def _pack_ids(ids):
    return np.array(ids, ID_TYPE).tobytes()


def _load_tiktoken_encoding(name, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        name,
        pat_str=pattern,
        mergeable_ranks=bpe.read_ranks(tokenizer_file(name)),
        special_tokens={},
    )


def _encode_documents(texts, name=queries.TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return [
        [*enc.ids, 0]
        for enc in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    "name, pattern",
    [
        (queries.RANKS, SPLIT_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", SPLIT_PATTERN),
        (queries.RANKS, r"\S+\s*|\s+"),
    ],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name, pattern):
    texts = EDGE_CASE_TEXTS + FUZZ_TEXTS
    ranks = tokenizer_file(name)
    reference = _load_tiktoken_encoding(name, pattern)
    rows = collect_sorted_by_id(
        bpe.decode(bpe.encode(documents(spark, texts), ranks, pattern), ranks)
    )
    assert [row.ids for row in rows] == [
        _pack_ids(reference.encode_ordinary(text or "")) for text in texts
    ]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]


def test_sample_corpus_round_trip_digests_match_reference(
    spark, sample_store, sample_texts
):
    encoding = _load_tiktoken_encoding(queries.RANKS)
    for row, text in zip(
        collect_sorted_by_id(queries.bpe_round_trip(spark, sample_store)),
        sample_texts,
        strict=True,
    ):
        ids = encoding.encode_ordinary(text)
        assert row[1:] == (
            len(ids),
            hashlib.sha256(_pack_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )


def test_decode_raises_on_unknown_token_id(spark):
    encoded_df = spark.createDataFrame([(_pack_ids([1, 99_999]),)], "ids binary")
    with pytest.raises(Exception, match="lacks some of the ids"):
        bpe.decode(encoded_df, tokenizer_file(queries.RANKS)).collect()


def _assert_contiguous_packing(pieces, ids_by_doc, sequence_length):
    """Assert that pieces cover every document and sequence without gaps, and only the last sequence can be short."""
    doc_offsets = dict.fromkeys(range(len(ids_by_doc)), 0)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
    assert list(doc_offsets.values()) == list(map(len, ids_by_doc))
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, sequence_length
        ) and 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


def test_sample_corpus_is_packed_contiguously(spark, sample_store, sample_texts):
    pieces = queries.packed_pieces(spark, sample_store).collect()
    ids_by_doc = _encode_documents(sample_texts)
    _assert_contiguous_packing(pieces, ids_by_doc, 1024)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            _pack_ids(
                ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
            )
        )


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_pieces_from_multiple_shards_reassemble_into_document_token_ids(spark, name):
    texts = EDGE_CASE_TEXTS + FUZZ_TEXTS
    pieces = pack_documents(
        documents(spark, texts, 7), tokenizer_file(name), 16
    ).collect()
    ids_by_doc = _encode_documents(texts, name)
    _assert_contiguous_packing(pieces, ids_by_doc, 16)
    actual = [
        b"".join(piece.ids for piece in group)
        for _, group in groupby(sorted(pieces), lambda piece: piece.doc_id)
    ]
    assert actual == list(map(_pack_ids, ids_by_doc))


@pytest.mark.parametrize("left_over, padded_to", [(5, 10), (4, 4)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, left_over, padded_to
):
    texts = [random_text(0, 9)]
    texts += [None] * ((left_over - len(_encode_documents(texts)[0])) % 10)
    pieces_df = pack_documents(
        documents(spark, texts, 1), tokenizer_file(queries.TOKENIZER), 10
    )
    sequences = sorted(assemble_sequences(pieces_df, 10, pad_id=7).collect())
    assert b"".join(sequence.ids for sequence in sequences) == _pack_ids(
        sum(_encode_documents(texts), []) + [7] * (padded_to - left_over)
    )
    assert all(
        sum(piece.length for piece in sequence.boundaries) == sequence.n_tokens
        for sequence in sequences
    )
