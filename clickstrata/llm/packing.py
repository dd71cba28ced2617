"""Packing tokenized documents into fixed-length sequences by vector best-fit.

Every document ends with a separator token.  Documents longer than a sequence are cut into full pieces, the
first piece taking the remainder.  A sequence has three capacities: tokens, documents and attention cost (the
sum of squared piece lengths).  Pieces are placed from long to short, each into the open sequence that can
take it under every capacity and scores best: either the largest weighted dot product of the piece with the
room left, or the smallest weighted norm of what would remain.

Pieces are dealt to tasks by a hash, in groups large enough that packing them apart costs less than one
sequence in a thousand; no task holds more than one group at a time.

Defined cases: a null text counts as empty and becomes one piece holding the separator; rows that repeat an
id are packed as documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstrata.llm.frames import stored

#: Pieces that are packed together.
GROUP_PIECES = 16_384
#: How byte-level tokenizers split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE_SCHEMA = "piece int, start bigint, length bigint, ids_crc32 bigint"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how the capacities weigh in the choice of a sequence."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    score: str = "norm"

    def __post_init__(self) -> None:
        if self.score not in ("norm", "dot"):
            raise ValueError("score must be 'norm' or 'dot'")
        if min(self.tokens, self.documents) < 1 or self.attention < self.tokens**2:
            raise ValueError("a sequence must be able to hold one full piece")


class TextEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    The vocabulary of a byte-level tokenizer file is ordered by merge, so its ids serve as merge ranks and the
    faster of two public encoders gives the same ids.  Names of special tokens in a text become those tokens."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        special = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
        # Printable bytes stand for themselves in the file, the others for the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.get, token)): i for token, i in vocabulary.items() if token not in special and set(token) <= byte_of.keys()}
        self._fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._special = list(special)
        self._path = path

    def encode(self, text: str) -> bytes:
        try:
            if any(token in text for token in self._special):
                return np.array(self._fast.encode(text, allowed_special="all"), "<u4").tobytes()
            return np.array(self._fast.encode_ordinary(text), "<u4").tobytes()
        except BaseException as error:  # the splitter gives up on endless runs of blanks
            if isinstance(error, (KeyboardInterrupt, SystemExit, MemoryError)):
                raise
            from tokenizers import Tokenizer

            plain = Tokenizer.from_file(self._path)
            return np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def cut_pieces(ids: bytes, tokens: int) -> list[tuple[int, int, int, int]]:
    """``piece, start, length, crc32`` of a document's ids (4 bytes each)."""
    total = len(ids) // 4
    first = total % tokens or min(total, tokens)
    bounds = [0, *range(first, total + 1, tokens)]
    return [(i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def _piece_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: str, separator: int, tokens: int
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(tokenizer)
    end = np.array([separator], "<u4").tobytes()
    for whole in batches:
        for start in range(0, whole.num_rows, 256):
            batch = whole.slice(start, 256)
            texts = [text or "" for text in batch.column("text").to_pylist()]
            pieces = [cut_pieces(encoder.encode(text) + end, tokens) for text in texts]
            owner = np.repeat(np.arange(len(texts)), [len(p) for p in pieces])
            piece, begin, length, crc = zip(*[p for of_text in pieces for p in of_text])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()),
                 pa.array(begin, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )


def document_pieces(docs: DataFrame, tokenizer: str, separator: int, tokens: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: the pieces of every whole document.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor can read."""
    slim = docs.select("doc_id", "text")
    kind = slim.schema["doc_id"].dataType.simpleString()
    cut = partial(_piece_batches, tokenizer=tokenizer, separator=separator, tokens=tokens)
    return slim.mapInArrow(cut, f"doc_id {kind}, {PIECE_SCHEMA}")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of each piece; ``lengths`` must fall."""
    n = len(lengths)
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)
    demands = np.column_stack([lengths, np.ones(n), lengths.astype(float) ** 2])
    room = np.empty((n, 3))
    names = np.empty(n, np.int64)
    sequence, offset = np.empty(n, np.int64), np.empty(n, np.int64)
    opened = used = 0
    least = demands[-1] if n else full
    for i, demand in enumerate(demands):
        if i % 512 == 0:  # sequences that cannot take even the shortest piece are closed
            open_ = np.flatnonzero((room[:used] >= least).all(axis=1))
            room[: len(open_)], names[: len(open_)] = room[open_], names[open_]
            used = len(open_)
        left = room[:used] - demand
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            if capacity.score == "norm":
                best = fits[np.argmin(((left[fits] / full) ** 2) @ weights)]
            else:
                best = fits[np.argmax((room[fits] / full * (demand / full)) @ weights)]
        else:
            best, used = used, used + 1
            room[best], names[best] = full, opened
            opened += 1
        sequence[i], offset[i] = names[best], capacity.tokens - room[best, 0]
        room[best] -= demand
    return sequence, offset


def _pack_batches(batches: Iterator[pa.RecordBatch], capacity: Capacity) -> Iterator[pa.RecordBatch]:
    """Packs each group (rows come sorted by group and falling length)."""

    def packed(group: pa.Table) -> pa.RecordBatch:
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        number = group["group"][0].as_py() * GROUP_PIECES * 4 + sequence
        out = group.drop_columns(["group"]).append_column("sequence_id", pa.array(number))
        return out.append_column("offset", pa.array(offset)).combine_chunks().to_batches()[0]

    held: list[pa.RecordBatch] = []
    for batch in batches:
        groups = batch.column("group").to_numpy()
        bounds = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(groups)]
        for start, end in zip(bounds, bounds[1:]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            if held and held[0].column("group")[0] != part.column("group")[0]:
                yield packed(pa.Table.from_batches(held))
                held = []
            held.append(part)
    if held:
        yield packed(pa.Table.from_batches(held))


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in the sequence; read twice, so store them."""
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    dealt = dealt.repartition("group").sortWithinPartitions("group", F.desc("length"), "doc_id", "piece", "ids_crc32")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(
        partial(_pack_batches, capacity=capacity), f"{schema}, sequence_id bigint, offset bigint"
    )


def packed_documents(
    docs: DataFrame, tokenizer: str, separator: int = 2, capacity: Capacity = Capacity()
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for all documents."""
    pieces = stored(document_pieces(docs, tokenizer, separator, capacity.tokens), "document-pieces")
    return pack_pieces(pieces, capacity)
