"""Byte-level BPE: encode text columns to token ids with offsets, and decode them.

Vocabularies are rank files (one ``base64-bytes rank`` pair a line), readable
at the same path on every executor. Token ids are stored packed, as
little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegwatch.llm.arrays import TextBlock, bound_batches, code_points, packed, text_blocks, unpacked
from pegwatch.llm.pretokens import piece_starts

CACHED_BYTES = 4 << 20  # of pieces and ids that a worker remembers, besides the objects that hold them; then it starts anew


class PieceIds(dict):
    """Packed token ids by piece, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        # The library joins byte pairs by rank; its own split is off, as every text it gets is one piece.
        self.bytes = 0
        self.merge = tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: bytes) -> bytes:
        ids = np.array(self.merge(piece.decode()), "<u4").tobytes()
        if len(piece) <= 100:
            if self.bytes >= CACHED_BYTES:
                self.clear()
                self.bytes = 0
            self.bytes += len(piece) + len(ids)
            self[piece] = ids
        return ids


class Vocabulary:
    """A rank file: piece cache for encoding, token bytes for decoding."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.pieces = PieceIds(ranks)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, read once per worker."""
    return Vocabulary(path)


def piece_cuts(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The byte and the code point at which each piece of a block starts, and the first piece of each document.

    All have one more entry for the end.
    """
    points, at, documents = code_points(block)
    starts = piece_starts(points, documents)
    return np.append(at[starts], len(block.data)), np.append(starts, len(points)), np.searchsorted(starts, documents)


def text_pieces(block: TextBlock) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The pieces of a block of documents, the first piece of each document, and the code point where each starts.

    Both arrays of places have one more entry for the end.
    """
    cuts, starts, firsts = piece_cuts(block)
    cuts, raw = cuts.tolist(), block.data.tobytes()
    return [raw[a:b] for a, b in zip(cuts, cuts[1:])], firsts, starts


def encoded(text: Column, path: str) -> Column:
    """Struct of ``n_tokens`` (long), ``ids`` and ``ends`` (packed; byte offset at which each token ends).

    NULL and empty texts have no tokens.
    """

    @F.arrow_udf("struct<n_tokens:bigint,ids:binary,ends:binary>")
    def encode(texts: pa.Array) -> pa.Array:
        words, parts = vocabulary(path), []
        for block in text_blocks(texts):
            pieces, firsts, _ = text_pieces(block)
            found = list(map(words.pieces.__getitem__, pieces))
            sizes = np.zeros(len(found) + 1, np.int64)
            np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4, out=sizes[1:])
            ids = np.frombuffer(b"".join(found), "<u4")
            bounds = sizes[firsts]
            ends = np.cumsum(words.lengths[ids]) - np.repeat(block.starts[:-1], np.diff(bounds))
            columns = [pa.array(np.diff(bounds)), packed(ids, bounds), packed(ends.astype("<u4"), bounds)]
            parts.append(pa.StructArray.from_arrays(columns, ["n_tokens", "ids", "ends"]))
        return pa.concat_arrays(parts) if parts else pa.array([], encode_type)

    encode_type = pa.struct([("n_tokens", pa.int64()), ("ids", pa.binary()), ("ends", pa.binary())])
    return encode(text)


def decoded(ids: Column, ends: Column, path: str) -> Column:
    """The bytes that packed ids stand for. NULL decodes to no bytes."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array, ends: pa.Array) -> pa.Array:
        tokens, bounds = unpacked(ids, "<u4")
        stops, same = unpacked(ends, "<u4")
        if not np.array_equal(bounds, same):
            raise ValueError("ids and ends hold different numbers of tokens")
        sizes = np.zeros(len(bounds), np.int64)
        full = bounds[1:] > bounds[:-1]
        sizes[1:][full] = stops[bounds[1:][full] - 1]  # a row has as many bytes as its last token ends at
        data = b"".join(map(vocabulary(path).tokens.__getitem__, tokens.tolist()))
        return packed(np.frombuffer(data, np.uint8), np.cumsum(sizes))

    return decode(ids, ends)


def encode_documents(documents: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``ids`` and ``ends`` to each row; columns of these names are replaced."""
    bound_batches(documents.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in documents.drop("n_tokens", "ids", "ends").columns])
    kept = documents.select(row.alias("row"), encoded(F.col(text), path).alias("tokens"))
    return kept.select("row.*", "tokens.*")
