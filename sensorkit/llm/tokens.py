"""Byte-level BPE encoding and decoding with a sentencepiece model made from the vocabulary.

The rank file of a byte-level BPE vocabulary is written out as a sentencepiece
BPE model: each token's bytes are mapped to printable characters, its score is
its negative rank, and normalisation is the identity, so that sentencepiece
merges in rank order and piece ids equal token ids. A text is split into
pre-tokens, each is encoded by itself, and ids are decoded by the inverse
byte mapping.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Callable, Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.session import ship_package

VOCABULARY = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the vocabulary.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PRE_TOKENS = 200_000  # a worker forgets its encoded pre-tokens beyond this number
NORMAL, UNKNOWN, BPE = 1, 2, 2  # sentencepiece's numbers for piece and model types


def read_ranks(path: str) -> list[bytes]:
    """Token bytes in rank order from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[k] for k in range(len(ranks))]


def byte_characters() -> list[str]:
    """A printable character for each byte: itself if it is visible in Latin-1, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protobuf field: bytes, a float, or a number from 0 to 127."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return bytes([number << 3, value])
    size, n = b"", len(value)
    while n > 127:
        size, n = size + bytes([n & 127 | 128]), n >> 7
    return bytes([number << 3 | 2]) + size + bytes([n]) + value


def sentencepiece_model(tokens: Iterable[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks."""
    shown = byte_characters()
    pieces = [("".join(shown[b] for b in t), -float(rank), NORMAL) for rank, t in enumerate(tokens)]
    pieces.append(("<unk>", 0.0, UNKNOWN))
    model = b"".join(_field(1, _field(1, p.encode()) + _field(2, score) + _field(3, kind)) for p, score, kind in pieces)
    trainer = _field(3, BPE)
    plain = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # no prefix, no space handling
    return model + _field(2, trainer) + _field(3, plain)


class Codec:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, model: bytes, pattern: str = PRE_TOKENS) -> None:
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split: Callable[[str], list[str]] = regex.compile(pattern).findall
        shown = byte_characters()
        self.to_shown = {b: ord(c) for b, c in enumerate(shown)}
        to_byte = {ord(c): b for b, c in enumerate(shown)}
        self.bytes_of = [self.pieces.id_to_piece(k).translate(to_byte).encode("latin-1")
                         for k in range(self.pieces.get_piece_size() - 1)]
        # a pre-token that is itself in the vocabulary is one token
        self.whole = {t: struct.pack("<I", k) for k, t in enumerate(self.bytes_of)}
        self.known: dict[str, bytes] = {}

    def _encode(self, word: str) -> bytes:
        raw = word.encode()
        ids = self.whole.get(raw)
        if ids is None:
            shown = raw.decode("latin-1").translate(self.to_shown)
            ids = np.array(self.pieces.encode(shown), "<u4").tobytes()
        if len(self.known) >= KNOWN_PRE_TOKENS:
            self.known.clear()
        if len(word) < 64:
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text, without special tokens."""
        known = self.known
        return np.frombuffer(b"".join([known.get(w) or self._encode(w) for w in self.split(text)]), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


@cache
def codec(model: bytes) -> Codec:
    """The codec of a model, made once in each worker."""
    return Codec(model)


def with_tokens(docs: DataFrame, tokenizer_dir: str | None = None, text: str = "text",
                name: str = "tokens", keep_ids: bool = True) -> DataFrame:
    """``docs`` with a struct column: ``n_tokens``, ``ids`` and the SHA-256 of ids and of decoded bytes.

    ``ids`` is an array of INT, or null without ``keep_ids``. The hash of the
    ids takes them as little-endian unsigned 32-bit integers. A null text
    counts as empty and has no tokens. ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR and is read by the calling process only.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    # a vocabulary has a fixed size, about 1 MB
    model = spark.sparkContext.broadcast(sentencepiece_model(read_ranks(os.path.join(folder, VOCABULARY))))

    @F.arrow_udf("n_tokens bigint, ids array<int>, ids_sha256 string, decoded_sha256 string")
    def encode(texts: pa.Array) -> pa.Array:
        use, rows = codec(model.value), []
        for t in texts:
            ids = use.encode(t.as_py() or "")
            rows.append((len(ids), ids.astype(np.int32) if keep_ids else None, hashlib.sha256(ids.tobytes()).hexdigest(),
                         hashlib.sha256(use.decode(ids)).hexdigest()))
        n, ids, encoded, decoded = zip(*rows, strict=True) if rows else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(encoded, pa.string()),
             pa.array(decoded, pa.string())], ["n_tokens", "ids", "ids_sha256", "decoded_sha256"])

    return docs.withColumn(name, encode(F.col(text)))
