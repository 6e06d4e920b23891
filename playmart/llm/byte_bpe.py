"""Byte-level BPE tokenization using a SentencePiece model built directly from a rank file.

Byte-level BPE merges the adjacent pair with the lowest rank, while SentencePiece merges the pair
with the highest score; both take the leftmost pair on ties. Mapping each byte to one character,
using negated ranks as scores and disabling normalization yields the same ids without any training.
"""

import base64
import struct
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from playmart.llm.batches import (
    Batches,
    Converter,
    to_list_array,
    map_batches,
    map_texts,
)
from playmart.llm.expressions import sanitize_text

# Pre-tokenization pattern for the 50k vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-task token id cache limits: number of entries, and pre-token length in characters.
MAX_CACHED_PRE_TOKENS = 300_000
MAX_CACHED_LENGTH = 64

# Byte-to-character mapping. Visible ASCII maps to itself; all other bytes are offset by 256.
_BYTE_TO_PIECE = {
    byte: byte if 0x20 < byte < 0x7F else byte + 0x100 for byte in range(256)
}
_PIECE_TO_BYTE = {character: byte for byte, character in _BYTE_TO_PIECE.items()}

# SentencePiece requires an unknown piece. No byte maps to its brackets, so no text can produce it.
_UNKNOWN_PIECE = "⟨unknown⟩"

# Field numbers and enum values from sentencepiece_model.proto.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE, _UNK_ID = 3, 40
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_TYPE_UNKNOWN, _MODEL_BPE = 2, 2


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _bytes_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_PIECE)


def _piece_to_bytes(piece: str) -> bytes:
    return piece.translate(_PIECE_TO_BYTE).encode("latin-1")


def _encode_varint(number: int) -> bytes:
    high_bits, low_bits = divmod(number, 0x80)
    return (
        bytes([low_bits | 0x80]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_protobuf_message(fields: Mapping[int, int | float | str | bytes]) -> bytes:
    """Serialize a mapping of field numbers to values in the protobuf wire format."""

    def encode_field(number: int, value: int | float | str | bytes) -> bytes:
        if isinstance(value, int):
            return _encode_varint(number << 3) + _encode_varint(value)
        if isinstance(value, float):
            return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
        payload = value.encode() if isinstance(value, str) else value
        return _encode_varint(number << 3 | 2) + _encode_varint(len(payload)) + payload

    return b"".join(encode_field(number, value) for number, value in fields.items())


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialized SentencePiece model in which each token's id is its rank.

    Raises:
        ValueError: The ranks have gaps or duplicates, or a single-byte token is missing.
    """
    tokens = sorted(ranks, key=ranks.get)
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("the ranks must count from 0, without gaps or repeats")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("every single byte needs a rank")
    pieces = [
        {_PIECE: _bytes_to_piece(token), _SCORE: -float(ranks[token])}
        for token in tokens
    ]
    pieces.append({_PIECE: _UNKNOWN_PIECE, _PIECE_TYPE: _TYPE_UNKNOWN})
    disabled_options = (
        _ADD_DUMMY_PREFIX,
        _REMOVE_EXTRA_WHITESPACES,
        _ESCAPE_WHITESPACES,
    )
    settings = {
        _TRAINER_SPEC: _encode_protobuf_message(
            {_MODEL_TYPE: _MODEL_BPE, _UNK_ID: len(tokens)}
        ),
        _NORMALIZER_SPEC: _encode_protobuf_message(
            {_NAME: "identity", **dict.fromkeys(disabled_options, False)}
        ),
    }
    return b"".join(
        _encode_protobuf_message({_PIECES: _encode_protobuf_message(piece)})
        for piece in pieces
    ) + _encode_protobuf_message(settings)


def _find_chars_unknown_to_arrow() -> str:
    """Return the letters and digits known to ``regex`` but missing from Arrow's Unicode tables.

    The ``regex`` package adopts new Unicode versions sooner than compiled tokenizers do. Like
    those tokenizers, Arrow treats these code points as unassigned, so they are split as symbols.
    """
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    alnum_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", code_points.tobytes().decode("utf-32-le"))
    )
    return "".join(
        alnum_chars.filter(pc.invert(pc.utf8_is_printable(alnum_chars))).to_pylist()
    )


class _PreTokenizer:
    """Splits text into pre-tokens, treating ``unassigned_chars`` as symbols."""

    def __init__(self, pattern: str, unassigned_chars: str):
        self._pattern = regex.compile(pattern)
        self._unassigned = frozenset(unassigned_chars)
        self._as_symbols = dict.fromkeys(
            map(ord, unassigned_chars), "\N{REPLACEMENT CHARACTER}"
        )

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or self._unassigned.isdisjoint(text):
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(text.translate(self._as_symbols))
        return [text[match.start() : match.end()] for match in matches]


class _Codec(dict):
    """Encoder and decoder for a model. The dict caches the packed ids of recent pre-tokens."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._vocabulary_size = self._processor.unk_id()
        pieces = self._processor.id_to_piece(list(range(self._vocabulary_size)))
        self._token_bytes = pa.array(map(_piece_to_bytes, pieces), pa.binary())

    def __missing__(self, pre_token: str) -> bytes:
        """Encode on a cache miss. A vocabulary entry is one token, even if no merges produce it."""
        piece = _bytes_to_piece(pre_token.encode())
        piece_id = self._processor.piece_to_id(piece)
        ids = (
            [piece_id]
            if piece_id < self._vocabulary_size
            else self._processor.encode(piece)
        )
        packed = struct.pack(f"{len(ids)}i", *ids)
        if len(self) >= MAX_CACHED_PRE_TOKENS:
            self.clear()
        if len(pre_token) <= MAX_CACHED_LENGTH:
            self[pre_token] = packed
        return packed

    def encode(self, texts: pa.Array, pre_tokenizer: _PreTokenizer) -> pa.ListArray:
        packed = [
            b"".join(map(self.__getitem__, pre_tokenizer(text)))
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array(ids, np.cumsum([0, *map(len, packed)]) // ids.itemsize)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        is_known = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, self._vocabulary_size)
        )
        tokens = self._token_bytes.take(pc.if_else(is_known, ids, None))
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        return pc.binary_join(to_list_array(tokens, np.cumsum([0, *lengths])), b"")


def encode(
    docs: DataFrame,
    model: bytes,
    split_pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` without truncation, returning ``doc_id`` and ``token_ids``.

    ``model`` is the output of ``serialize_model``. Special token strings are encoded as ordinary
    text. With ``round_trip``, the ids are also decoded into a ``decoded`` column in the same pass.
    Only the model is broadcast, and there is no shuffle.

    Null or empty text yields no tokens. Duplicate rows and null ``doc_id`` values are preserved,
    other columns are ignored, and empty input yields an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    unassigned_chars = _find_chars_unknown_to_arrow()

    def make_encoder() -> Converter:
        codec = _Codec(broadcast_model.value)
        pre_tokenizer = _PreTokenizer(split_pattern, unassigned_chars)

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = codec.encode(texts, pre_tokenizer)
            return [ids, codec.decode(ids)] if round_trip else [ids]

        return encode_batch

    output_ddl = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    return map_texts(
        docs.select("doc_id", sanitize_text().alias("text")), make_encoder, output_ddl
    )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes.

    The output is binary because a token sequence may end mid-character. A null or empty list
    yields empty bytes, and a list with a null or unknown id yields null. Other columns are ignored.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode_batches(batches: Batches) -> Batches:
        codec = _Codec(broadcast_model.value)
        for batch in batches:
            yield batch.select([0]).append_column(
                "decoded", codec.decode(batch["token_ids"])
            )

    doc_tokens = encoded.select("doc_id", "token_ids")
    return map_batches(
        doc_tokens,
        decode_batches,
        StructType([doc_tokens.schema[0]]).add("decoded", "binary"),
    )
