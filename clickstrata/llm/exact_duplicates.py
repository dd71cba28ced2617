"""Exact duplicates by progressive refinement.

Lengths are counted first.  Only where several texts share a length is a short prefix hashed, and only where
several share that too is the whole text read and hashed.  What the steps hand on are ids and numbers: texts
are looked up by document, never brought together by content, however many copies one of them has.

Defined cases: a null text counts as empty; all empty texts are equal; of equal texts the largest id
stays (a null id loses to any other); rows that repeat an id together with its text are copies like any
other, and ``drop_exact_duplicates`` leaves one of them; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstrata.llm.frames import small_side, stored, text_hash, text_or_empty, without_copies

#: Characters of the text that the second step hashes.
PREFIX_CHARS = 256


def shared_prefixes(docs: DataFrame) -> DataFrame:
    """The distinct ``doc_id`` of texts that share both length and prefix with another text."""
    text = text_or_empty(docs)
    lengths = docs.select(F.octet_length(text).alias("n_bytes")).groupBy("n_bytes").count().where("count > 1")
    lengths = small_side(stored(lengths.select("n_bytes"), "shared-lengths"))
    starts = docs.select("doc_id", F.octet_length(text).alias("n_bytes"), F.substring(text, 1, PREFIX_CHARS).alias("start"))
    shapes = starts.join(lengths, "n_bytes").select("doc_id", "n_bytes", F.xxhash64("start").alias("prefix_hash"))
    shapes = stored(shapes, "text-shapes")
    shared = shapes.groupBy("n_bytes", "prefix_hash").count().where("count > 1").drop("count")
    shared = small_side(stored(shared, "shared-shapes"))
    return shapes.join(shared, ["n_bytes", "prefix_hash"]).select("doc_id").distinct()


def exact_duplicates(docs: DataFrame, every_digest: bool = False) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256, text_hash``.

    The hashes are null where no other text shares length and prefix, unless ``every_digest`` asks for them."""
    alike = stored(shared_prefixes(docs).select(F.col("doc_id").alias("alike_id")), "alike-documents")
    alike_side = small_side(alike)
    text = text_or_empty(docs)
    hashes = [text_hash(docs).alias("text_hash"), F.sha2(text, 256).alias("text_sha256")]
    is_alike = docs["doc_id"].eqNullSafe(alike_side["alike_id"])
    if every_digest:
        digests = stored(docs.select("doc_id", *hashes), "text-digests")
        rest = None
        compared = digests.join(alike_side, digests["doc_id"].eqNullSafe(alike_side["alike_id"]), "left_semi")
    else:
        compared = digests = stored(
            docs.join(alike_side, is_alike, "left_semi").select(docs["doc_id"], *hashes), "text-digests"
        )
        rest = docs.select("doc_id").join(alike_side, is_alike, "left_anti")
    groups = compared.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    groups = stored(groups.where("group_size > 1"), "copy-groups").withColumn("copies", F.lit(True))
    keep = F.when(F.col("copies"), F.col("keep_id")).otherwise(F.col("doc_id"))
    judged = digests.join(small_side(groups), "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
        "text_hash",
    )
    if rest is None:
        return judged
    alone = rest.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    return judged.unionByName(alone, allowMissingColumns=True)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    return without_copies(docs, stored(exact_duplicates(docs), "exact-duplicates"))
