"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked by bit distance.

A fingerprint bit is set if it is set in more than half of the hashes of the text's shingles.  All pairs
of fingerprints within the radius are found exactly.  Two fingerprints that differ in at most ``radius``
bits agree in at least one of ``radius + 1`` bands of bits, so only fingerprints that share a band are
compared.  Inside a band value, fingerprints are laid out in tiles ordered by population count; tile pairs
whose counts differ by more than the radius are skipped, the others are compared by exclusive-or and bit
count.  A band value with many fingerprints is split into blocks, and each pair of blocks is a unit of its own.

Defined cases: a null text counts as empty; a text without words has fingerprint zero and is linked like
any other; equal fingerprints are one node whatever the number of documents; null ids take part, and a
component's name is its smallest id that is not null; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstrata.llm.components import connected_components
from clickstrata.llm.frames import small_side, stored, text_hash, without_copies

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
#: Fingerprints of one band value that one task compares at once; larger values are split into blocks.
BLOCK_ROWS = 4096
#: Side of a comparison tile.
TILE = 256
#: Shingles whose bits are counted at once.
COUNT_ROWS = 255 * 64


def _bit_sums(digests: np.ndarray) -> np.ndarray:
    """How many of the 8-byte hashes have each of the 64 bits set, highest bit first."""
    sums = np.zeros(64, np.int64)
    for start in range(0, len(digests), COUNT_ROWS):
        bits = np.unpackbits(digests[start : start + COUNT_ROWS], axis=1)
        whole = len(bits) // 255 * 255
        sums += bits[whole:].sum(axis=0, dtype=np.uint8)
        if whole:
            sums += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return sums


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit number.

    ``A-Z`` are lower-cased, words end at blanks and control characters 9 to 13, and shingles are joined by
    one blank; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    digests = b"".join([xxhash.xxh64_digest(joined[start:end], HASH_SEED) for start, end in spans])
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    majority = _bit_sums(hashes) * 2 > len(hashes)
    return int(np.packbits(majority).view(">i8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.int64, len(texts))
        columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(values)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fp"])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, fp``: the fingerprint of every whole text."""
    slim = docs.select("doc_id", "text", text_hash(docs).alias("text_hash"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words),
        f"doc_id {kind}, text_hash bigint, fp bigint",
    )


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of the linked positions ``a[i]``, ``b[i]``; ``root`` names each position's group."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def near_groups(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the position of the first one in its group, groups being joined by all pairs
    within ``radius`` bits.  ``values`` are unsigned and ordered by population count."""
    counts = np.bitwise_count(values)
    root = np.arange(len(values))
    for i in range(0, len(values), TILE):
        rows = values[i : i + TILE]
        for j in range(i, len(values), TILE):
            if int(counts[j]) - int(counts[min(i + TILE, len(values)) - 1]) > radius:
                break
            close = np.bitwise_count(rows[:, None] ^ values[None, j : j + TILE]) <= radius
            a, b = np.nonzero(close)
            _merge(root, a + i, b + j)
    return root


def _link_units(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of each unit (rows come sorted by unit): every fingerprint with the first of its group."""

    def links(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unit = np.unique(unit)
        unit = unit[np.argsort(np.bitwise_count(unit), kind="stable")]
        root = near_groups(unit, radius)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return unit[moved], unit[root[moved]]

    kept_unit, kept = None, np.empty(0, np.uint64)
    for batch in batches:
        units = batch.column("unit").to_numpy(zero_copy_only=False)
        values = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
        if not len(units):
            continue
        if kept_unit is not None:
            units = np.concatenate((np.full(len(kept), kept_unit), units))
            values = np.concatenate((kept, values))
        bounds = np.flatnonzero(units[1:] != units[:-1]) + 1
        starts = np.concatenate(([0], bounds))
        full = starts[:-1][np.diff(starts) > 1]
        ends = starts[1:][np.diff(starts) > 1]
        found = [links(values[s:e]) for s, e in zip(full.tolist(), ends.tolist())]
        kept_unit, kept = units[-1], values[starts[-1] :]
        if found:
            yield _link_batch(found)
    if len(kept) > 1:
        yield _link_batch([links(kept)])


def _link_batch(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _units(distinct: DataFrame, radius: int) -> DataFrame:
    """``unit, fp``: each fingerprint once for every unit that compares it."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    bands = [
        F.struct(
            F.lit(i).alias("band"),
            F.shiftrightunsigned("fp", low).bitwiseAND((1 << (high - low)) - 1).alias("bits"),
        )
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    banded = distinct.select("fp", F.explode(F.array(*bands)).alias("at")).select("fp", "at.band", "at.bits")
    crowded = banded.groupBy("band", "bits").count().where(F.col("count") > BLOCK_ROWS)
    crowded = crowded.select("band", "bits", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    crowded = small_side(stored(crowded, "crowded-bands"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), blocks)
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")),
    )
    spread = banded.join(crowded, ["band", "bits"], "left").select("fp", "band", "bits", F.explode(pairs).alias("p"))
    return spread.select(F.xxhash64("band", "bits", "p.x", "p.y").alias("unit"), "fp")


def near_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``a, b``: links that join all fingerprints of the column ``fp`` within ``radius`` bits.

    They span the same groups as all such pairs do, with at most one link per fingerprint and unit."""
    if not 0 <= radius < 16:
        raise ValueError("radius must lie between 0 and 15")
    units = _units(distinct, radius)
    dealt = units.repartition("unit").sortWithinPartitions("unit")
    return dealt.mapInArrow(partial(_link_units, radius=radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, text_hash, fp, component_id, kept`` for every document.

    ``component_id`` is the smallest id reachable over links; the document that has it is the one kept."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = prints.groupBy("fp").agg(F.min(row).alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct, "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("fp"), radius))
    groups = small_side(stored(groups.select(F.col("node").alias("fp"), "component"), "fingerprint-groups"))
    shared = distinct.join(groups, "fp", "left").where("component IS NOT NULL OR copies > 1")
    shared = shared.withColumn("component", F.coalesce("component", "fp"))
    firsts = shared.groupBy("component").agg(F.min("first").alias("group_first"))
    named = shared.join(firsts, "component").select("fp", "group_first")
    first = F.coalesce("group_first", row)
    return prints.join(small_side(stored(named, "group-names")), "fp", "left").select(
        "doc_id", "text_hash", "fp", first["doc_id"].alias("component_id"), first.eqNullSafe(row).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """``docs`` with one document of each group, the one whose id names it; columns unchanged."""
    return without_copies(docs, stored(near_duplicates(docs, shingle_words, radius), "near-duplicates"))
