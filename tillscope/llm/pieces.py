"""Encode and decode text with a SentencePiece byte-pair encoding (BPE) model, using seeded BPE-dropout."""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tillscope.functions.names import column
from tillscope.llm.batches import (
    to_list_array,
    broadcast_model,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
)
from tillscope.llm.merge_dropout import NO_PIECE, MergeTable, merge_symbols

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_ENCODED_SCHEMA = "ids array<int>, n_pieces bigint, lossless boolean"


@dataclass(frozen=True)
class Vocabulary:
    """The model data that executors need. Its size is a few megabytes regardless of the corpus."""

    surfaces: pa.Array
    by_character: np.ndarray
    by_byte: np.ndarray
    merges: MergeTable

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as piece ids. A space is prepended so that the first word is encoded like any other."""
        prefixed = [f" {text}" if text else "" for text in texts.to_pylist()]
        lengths = np.array([len(text) + 1 for text in prefixed], np.int64)
        offsets = lengths_to_offsets(lengths)
        ends = offsets[1:] - 1
        code_points = np.frombuffer(
            "\0".join([*prefixed, ""]).encode("utf-32-le"), np.uint32
        )
        symbols = self.by_character.take(code_points, mode="clip").astype(np.int64)
        symbols[ends] = NO_PIECE

        active_mask = merge_symbols(
            self.merges, symbols, concat_ranges(keys, lengths).view(np.uint64), dropout
        )
        active_mask[ends] = False
        positions = np.flatnonzero(active_mask)
        ids, id_offsets = self._spell_out_unknown(
            symbols[positions], code_points[positions]
        )
        id_lists = to_list_array(ids, id_offsets[np.searchsorted(positions, offsets)])
        return pa.ListArray.from_arrays(
            id_lists.offsets, id_lists.values, mask=texts.is_null()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, NO_PIECE
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(
            to_list_array(self.surfaces.take(valid_ids), offsets), b""
        ).to_pylist()
        texts = pa.array(
            [raw.removeprefix(b" ").decode(errors="replace") for raw in joined],
            pa.string(),
        )
        return pc.if_else(ids.is_valid(), texts, None)

    def _spell_out_unknown(
        self, symbols: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to out-of-vocabulary characters. Returns the ids and each symbol's offset into them."""
        unknown = np.flatnonzero(symbols == NO_PIECE)
        sizes = np.ones(len(symbols), np.int64)
        sizes[unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[unknown], side="right"
        )
        ids = np.repeat(symbols.astype(np.int32), sizes)
        utf8_bytes = code_points[unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == NO_PIECE] = self.by_byte[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, lengths_to_offsets(sizes)


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a model file, by default ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``. Executors do not need the file.

    The model must use BPE with byte fallback and no text normalisation; otherwise encoding is not lossless.
    """
    model = SentencePieceProcessor(
        model_file=model_path
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    by_byte = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    if model.unk_id() != NO_PIECE or not all(map(model.is_byte, by_byte.tolist())):
        raise ValueError(
            "the model must fall back on bytes, and have id 0 for its unknown piece"
        )

    piece_ids = range(model.get_piece_size())
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    regular_ids = [
        piece_id
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_checks)
    ]
    piece_to_id = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
        for piece_id in regular_ids
    }
    surfaces = {piece_id: piece.encode() for piece, piece_id in piece_to_id.items()}
    surfaces |= {
        piece_id: bytes([byte]) for byte, piece_id in enumerate(by_byte.tolist())
    } | {NO_PIECE: "�".encode()}
    code_point_to_id = {
        ord(piece): piece_id
        for piece, piece_id in piece_to_id.items()
        if len(piece) == 1
    }
    by_character = np.full(max(code_point_to_id) + 2, NO_PIECE, np.int32)
    by_character[list(code_point_to_id)] = list(code_point_to_id.values())
    vocabulary = Vocabulary(
        pa.array([surfaces.get(piece_id, b"") for piece_id in piece_ids]),
        by_character,
        by_byte,
        MergeTable.of(
            piece_to_id, np.array([model.get_score(piece_id) for piece_id in piece_ids])
        ),
    )

    sample_text = "  Unrepresentative ﬁrst-hand\ttokenisations, 2048 of them\n"
    if vocabulary.encode(
        pa.array([sample_text]), np.zeros(1, np.int64), 0.0
    ).to_pylist() != [model.encode(sample_text)]:
        raise ValueError(
            "the model must be a byte-pair model that adds a leading space and normalises nothing"
        )
    return vocabulary


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 42,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with piece ``ids``, their count ``n_pieces`` and a ``lossless`` flag, in one scan.

    Each candidate merge is skipped with probability ``dropout``; 0 gives the model's standard encoding. Sampling
    depends only on ``seed``, the key and the text, so task retries and duplicate rows produce the same ids, while a
    different seed or key resamples them. ``lossless`` reports whether the ids round-trip to the original text. It
    should always be true: even U+2581, which the model would treat as a space, is encoded with byte fallback.

    Null text produces null ids and empty text an empty array; both have 0 pieces. Null keys are treated as regular
    keys, and empty input produces empty output. Other columns pass through unless an output column replaces them.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    result_schema = StructType.fromDDL(_ENCODED_SCHEMA)
    passthrough_cols = docs.drop(text_column, *result_schema.names).columns
    key = F.xxhash64(F.lit(seed).cast("long"), column(key_column))
    # Temporarily rename the passthrough columns, since ``mapInArrow`` cannot handle names that need quoting.
    keyed = docs.select(
        column(text_column).cast("string"), key, *map(column, passthrough_cols)
    ).toDF("text", "key", *(f"carried_{i}" for i in range(len(passthrough_cols))))
    schema = StructType(keyed.schema.fields[2:] + result_schema.fields)
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            ids = broadcast_vocab.value.encode(
                chunk["text"], chunk["key"].to_numpy(), dropout
            )
            counts = pc.list_value_length(ids).fill_null(0).cast(pa.int64())
            lossless = pc.equal(
                broadcast_vocab.value.decode(ids), chunk["text"]
            ).fill_null(True)
            yield pa.record_batch(
                [*chunk.columns[2:], ids, counts, lossless], schema.names
            )

    return keyed.mapInArrow(encode, schema).toDF(
        *passthrough_cols, *result_schema.names
    )


def decode_pieces(
    encoded: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids"
) -> DataFrame:
    """Add or replace ``text`` by decoding the ids. A null array decodes to null and an empty array to empty text.

    Control pieces produce no output. Null or unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    broadcast_vocab = broadcast_model(encoded.sparkSession, vocabulary)

    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_vocab.value.decode(ids[i : i + 256])
                for i in range(0, len(ids) or 1, 256)
            ]
        )

    return encoded.withColumn("text", F.arrow_udf(decode, "string")(column(ids_column)))
