"""Byte-level BPE encoding and decoding through a SentencePiece model made from the vocabulary.

The rank file lists byte strings in merge order.  Each becomes a piece of a
SentencePiece BPE model: its bytes are mapped to printable characters, and
its score is its negative rank, so merging by highest score is merging by
lowest rank.  The model's text normalisation is the identity.  A text is cut
into pre-tokens by the vocabulary's split pattern, every distinct pre-token
is encoded by the model once per task, and ids are decoded by mapping pieces
back to bytes.  Special tokens are never produced from text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricetrail.llm.stretches import Remembered, joined
from pricetrail.llm.words import text_slices

#: The split pattern that belongs to the .tiktoken rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: byte strings to ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, filter(bytes.strip, lines))}


def byte_characters() -> list[str]:
    """A visible character for every byte: itself where printable, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def _varint(n: int) -> bytes:
    out = bytearray()
    n &= (1 << 64) - 1
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n)


def _bytes(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the ranks.

    Field numbers are those of the public SentencePiece model format.  The
    unknown piece, which the format requires, comes after the vocabulary.
    """
    shown = byte_characters()
    out = []
    for piece, rank in sorted(ranks.items(), key=lambda item: item[1]):
        text = "".join(shown[b] for b in piece).encode()
        out.append(_bytes(1, _bytes(1, text) + b"\x15" + struct.pack("<f", -float(rank)) + _number(3, 1)))
    out.append(_bytes(1, _bytes(1, b"<unk>") + b"\x15" + struct.pack("<f", 0.0) + _number(3, 2)))
    # Model type 2 is BPE; fields 40 to 43 are the unknown, begin, end and padding ids.
    trainer = _number(3, 2) + _number(4, len(ranks) + 1) + _number(40, len(ranks))
    trainer += _number(41, -1) + _number(42, -1) + _number(43, -1)
    # No dummy prefix, white space neither removed nor escaped.
    normalizer = _bytes(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(out) + _bytes(2, trainer) + _bytes(3, normalizer)


class ByteBpe:
    """Encodes strings to ids and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import regex
        import sentencepiece

        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must be 0, 1, 2, ... without gaps")
        # The regex module's \s has four control characters more than Unicode's white space.
        exact = pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        self._split = regex.compile(exact).findall
        self._model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self._shown = dict(enumerate(byte_characters()))
        self.pieces = sorted(ranks, key=ranks.__getitem__)

    def encode_all(self, strings: list[str]) -> list[list[int]]:
        """The ids of each string: those of its pre-tokens in order."""
        found = list(map(self._split, strings))
        pre_tokens = list({x for part in found for x in part})
        # Latin-1 maps bytes to code points one to one, ready for the character table.
        mapped = [x.encode().decode("latin-1").translate(self._shown) for x in pre_tokens]
        ids = dict(zip(pre_tokens, self._model.encode(mapped, num_threads=1)))
        return [ids[part[0]] if len(part) == 1 else [i for x in part for i in ids[x]] for part in found]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def encoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) of every document; a null text has no ids.

    Each row is encoded by itself: repeated rows give repeated results.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches):
        known = Remembered(ByteBpe(ranks.value).encode_all, np.int32)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                ids, offsets = known.encode(texts)
                column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[texts.rows], column], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def _runs(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte strings as one array, with the begin and length of each."""
    length = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum(length) - length, length


def digests(encoded_docs: DataFrame, ranks_path: str) -> DataFrame:
    """What the ids of each document say, read back from them.

    doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one space) and
    decoded_sha256 (of the bytes that the ids decode to by the inverse of the
    vocabulary).  Null ids count as none.
    """
    ranks = encoded_docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches):
        pieces = _runs(sorted(ranks.value, key=ranks.value.__getitem__))
        decimals = _runs([b"%d " % i for i in range(len(ranks.value))])
        for batch in batches:
            rows = []
            for ids in batch.column("ids"):
                ids = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
                listed, whole = hashlib.sha256(), hashlib.sha256()
                for at in range(0, len(ids), 1 << 18):
                    part = ids[at : at + (1 << 18)]
                    whole.update(joined(pieces[0], pieces[1][part], pieces[2][part]))
                    text = joined(decimals[0], decimals[1][part], decimals[2][part])
                    listed.update(text[:-1] if at + len(part) == len(ids) else text)
                rows.append((len(ids), listed.hexdigest(), whole.hexdigest()))
            n_tokens, listed, whole = map(list, zip(*rows)) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_tokens, pa.int64()), pa.array(listed, pa.string()), pa.array(whole, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    out = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encoded_docs.select("doc_id", "ids").mapInArrow(run, out)


def byte_bpe_round_trips(spark, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``digests`` of all documents, encoded by the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return digests(encoded(spark.read.parquet(f"{root}/documents.parquet"), path), path)
