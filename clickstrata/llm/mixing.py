"""Mixing sources to target weights by systematic sampling.

Every source has a weight and so a target share of all words.  Each of its documents is expected to appear
target / size times.  Documents are laid on a line in which each takes that length, one offset is added, and
a document is emitted once for every whole number its stretch crosses.  Along the line documents are ordered
by size class, so that small and large ones are taken evenly.

The line is built from sums of blocks: a source's documents are dealt to blocks by size class and a hash of
the id, and only the rows of one block are ordered together.  Blocks are summed in stretches and the stretches
along each source, so a source with most of the documents is neither one long sort nor one long sum.

Defined cases: a null text has size 0; null sources form one source, ordered last; sources without words
have target 0; documents without words can be emitted, which adds no words; rows that repeat an id are
documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstrata.llm.frames import free_name, small_side, stored, text_hash, text_or_empty

#: A word: a run without blanks and control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source gives at most this many times its own words.
MOST_REPEATS = 3
#: Documents that are ordered together, about.
BLOCK_ROWS = 500
#: Blocks of a size class that are summed together.
STRETCH_BLOCKS = 1_000


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """``key, source_size, target`` from ``key, source_size``: the words to take from each source.

    All words are shared by weight.  A source above ``most`` times its size gives only that much and the
    excess is shared again by weight.  The outcome is one water level: a source gives its weight times the
    level or its limit, whichever is less.  Sources are one row each, so their windows stay small."""
    by_name = Window.orderBy("key")
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    )
    full_at = F.col("limit") / F.col("weight")
    ranked = sizes.withColumn("weight", weight).withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    before = Window.orderBy(full_at, "key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    ranked = ranked.withColumn("level", level)
    # The first source that the level does not fill sets it.
    first = F.min(F.when(F.col("level") <= full_at, F.struct(full_at.alias("at"), "key", "level")))
    level = first.over(everything)["level"]
    return ranked.select(
        "key", "source_size", F.least("limit", F.col("weight") * level).alias("target")
    )


def _block_offsets(sized: DataFrame) -> DataFrame:
    """``key, size_class, salt, rows_before``: each block of a source with the rows that lie before it."""
    stretch = ["key", "size_class", "stretch"]

    def before(rows: str, within: list[str], order: list[str]) -> Column:
        along = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(rows).over(along), F.lit(0))

    blocks = sized.groupBy("key", "size_class", "salt").agg(F.count(F.lit(1)).alias("rows"))
    blocks = stored(blocks.withColumn("stretch", F.floor(F.col("salt") / STRETCH_BLOCKS)), "block-rows")
    stretches = blocks.groupBy(*stretch).agg(F.sum("rows").alias("rows"))
    stretches = stretches.select(*stretch, before("rows", ["key"], ["size_class", "stretch"]).alias("stretches_before"))
    blocks = blocks.withColumn("blocks_before", before("rows", stretch, ["salt"])).join(stretches, stretch)
    return blocks.select(
        "key", "size_class", "salt", (F.col("stretches_before") + F.col("blocks_before")).alias("rows_before")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS, seed: int = 42
) -> DataFrame:
    """``doc_id, text_hash, source, size, source_size, target, copies`` for every document.

    The offset comes from ``seed`` and the source's name, so the same input gives the same mix."""
    size = word_count(text_or_empty(docs))
    sized = docs.select("doc_id", "source", text_hash(docs).alias("text_hash"), size.alias("size"))
    # One text key for all joins: null sources get a name that sorts after every other.
    sized = sized.withColumn("key", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("t")))
    sized = stored(sized.withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 4)), "document-sizes")

    classes = sized.groupBy("key", "size_class").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("salts"), F.sum("size").alias("words")
    )
    classes = stored(classes, "size-classes")
    sources = classes.groupBy("key").agg(F.sum("words").alias("source_size"))
    sources = small_side(stored(source_targets(sources, weights, most), "source-targets"))

    salted = sized.join(small_side(classes.select("key", "size_class", "salts")), ["key", "size_class"])
    salted = salted.withColumn("salt", F.pmod(F.xxhash64("doc_id", "text_hash"), "salts"))
    blocks = small_side(stored(_block_offsets(salted), "mixing-blocks"))
    inside = Window.partitionBy("key", "size_class", "salt").orderBy("size", "doc_id", "text_hash")
    placed = salted.withColumn("place", F.row_number().over(inside))
    placed = placed.join(blocks, ["key", "size_class", "salt"]).join(sources, "key")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    end = F.col("rows_before") + F.col("place")
    copies = F.floor(end * rate + offset) - F.floor((end - 1) * rate + offset)
    copies = F.least(copies, F.lit(int(-(-most // 1)))).cast("int")
    return placed.select("doc_id", "text_hash", "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS, seed: int = 42
) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, columns unchanged.

    Rows that repeat both id and text are taken equally often, their mean rounded."""
    mix = mix_sources(docs, weights, most, seed)
    taken = mix.groupBy("doc_id", "text_hash").agg(F.round(F.avg("copies")).cast("int").alias("_copies"))
    taken = taken.where("_copies > 0").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_copies")
    taken = small_side(stored(taken, "taken-documents"))
    same = docs["doc_id"].eqNullSafe(taken["_id"]) & (text_hash(docs) == taken["_hash"])
    repeats = F.explode(F.sequence(F.lit(1), taken["_copies"])).alias(free_name(docs, "repeat"))
    copies = docs.join(taken, same).select(*[docs[c] for c in docs.columns], repeats)
    return copies.drop(copies.columns[-1])
