import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import texts_table, with_clashing_columns
from tillscope.llm.batches import splitmix64
from tillscope.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from tillscope.llm.queries import document_pieces
from tillscope.llm.tables import read_corpus_table
from tillscope.session import create_local_dataframe

_PARTS = [
    "the",
    "ation",
    "in",
    "A",
    "é",
    " ",
    "   ",
    "\n",
    "12",
    "...",
    "梦",
    "😀",
    "\0",
    "<s>",
    "inter" * 14,
    " " * 70,
]
_TEXTS = st.lists(
    st.lists(st.sampled_from(_PARTS), max_size=8).map("".join), min_size=1, max_size=4
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def reference_bpe_dropout(model, text: str, key: int, dropout: float) -> list[int]:
    """Encode with naive BPE-dropout: repeatedly scan the text and apply the highest-scoring merge not dropped."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []

    def is_merge_allowed(offset: int, piece_id: int) -> bool:
        random_bits = (
            splitmix64(splitmix64(np.array([piece_id])) + np.uint64(key + offset))[0]
            >> 11
        )
        return not model.is_control(piece_id) and random_bits >= round(dropout * 2**53)

    while merges := [
        (-model.get_score(piece_id), i)
        for i, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
        if (piece_id := model.piece_to_id(left + right))
        and is_merge_allowed(offset, piece_id)
    ]:
        i = min(merges)[1]
        symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]
    pieces_per_symbol = (
        (
            [symbol]
            if model.piece_to_id(symbol)
            else [f"<0x{byte:02X}>" for byte in symbol.encode()]
        )
        for _, symbol in symbols
    )
    return [
        model.piece_to_id(piece) for pieces in pieces_per_symbol for piece in pieces
    ]


@settings(deadline=None, database=None)
@given(texts=_TEXTS)
def test_encode_without_dropout_matches_sentencepiece(vocabulary, model, texts):
    assert vocabulary.encode(
        pa.array(texts), np.arange(len(texts)), 0.0
    ).to_pylist() == model.encode(texts)


@settings(deadline=None, database=None, max_examples=40)
@given(texts=_TEXTS, dropout=st.sampled_from([0.1, 0.5, 1.0]))
def test_encode_with_dropout_matches_reference(vocabulary, model, texts, dropout):
    actual = vocabulary.encode(
        pa.array(texts), 10**6 * np.arange(len(texts)), dropout
    ).to_pylist()
    assert actual == [
        reference_bpe_dropout(model, text, 10**6 * i, dropout)
        for i, text in enumerate(texts)
    ]


@settings(deadline=None, database=None)
@given(texts=st.lists(st.none() | st.text() | st.text("▁ a\U0010ffff")))
def test_arbitrary_text_round_trips(vocabulary, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()), np.arange(len(texts)), 0.3)
    assert vocabulary.decode(ids).to_pylist() == texts


def test_ids_vary_with_key_and_seed_but_not_with_partitioning(spark, vocabulary):
    docs_df = texts_table(
        spark, ["the internationalisation of representative organisations " * 5] * 10
    )

    def collect_token_ids(df, seed):
        return [
            tuple(row.ids)
            for row in encode_pieces(df, vocabulary, seed=seed)
            .orderBy("doc_id")
            .collect()
        ]

    baseline = collect_token_ids(docs_df, 1)
    assert baseline == collect_token_ids(docs_df.repartition(3), 1)
    assert len({*baseline, *collect_token_ids(docs_df, 2)}) == 20


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " ▁ "),
        (3, " ▁ "),
        (4, "wörter " * 200_000 + "a" * 20_000),
    ]
    docs_df = with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string"),
        "ids",
        "piece_key",
    )
    encoded_df = encode_pieces(docs_df, vocabulary)
    assert encoded_df.columns == [
        "doc_id",
        "piece_key",
        "a.b",
        "ids",
        "n_pieces",
        "lossless",
    ]
    actual = (
        decode_pieces(encoded_df, vocabulary).drop("ids").orderBy("doc_id").collect()
    )
    assert [(row.doc_id, row.text) for row in actual] == rows
    assert all(row.lossless for row in actual) and [
        row.n_pieces for row in actual[1:3]
    ] == [0, 0]
    assert (
        decode_pieces(encode_pieces(docs_df.limit(0), vocabulary), vocabulary).collect()
        == []
    )


def test_decode_skips_control_tokens_and_replaces_invalid_ids(vocabulary, model):
    ids = pa.array(
        [
            [model.bos_id(), *model.encode("ok"), model.eos_id()],
            [None, -1, 10**6, model.piece_to_id("<0xFF>")],
        ]
    )
    assert vocabulary.decode(ids).to_pylist() == ["ok", "�" * 4]


def test_document_pieces_on_sample_data(spark, small_dir, model):
    texts = [
        row.text for row in read_corpus_table(spark, small_dir, "documents").collect()
    ]
    rows = document_pieces(spark, small_dir).collect()
    assert sorted(model.decode(row.ids) for row in rows) == sorted(texts)
    assert (
        1.02
        < sum(row.n_pieces for row in rows) / sum(map(len, model.encode(texts)))
        < 1.3
    )
