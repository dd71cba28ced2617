"""Document fingerprints from spot signatures.

Very common words anchor a text: the content words from one anchor to the next are cut into successive chains of
``CHAIN_WORDS`` (the last may be shorter), and each chain is a signature.  The start of a text is an anchor too, so
every content word is part of a signature.  The set of signatures is the fingerprint.  Two fingerprints are as
alike as their sets' Jaccard coefficient, which cannot exceed the quotient of the set lengths.

Defined cases: a null text counts as empty; a text without words has an empty fingerprint, and two of those
are alike; rows that repeat an id follow each other in the order of their texts' hashes; null ids come last;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstrata.llm.frames import small_side, stored, text_hash, text_or_empty

#: Very common words of four languages; each may anchor a chain.
ANCHORS = (
    "a an and are as at be by for from has in is it of on or that the this to was were with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au aux ce dans du est et la le les ou par pas pour que qui sur un une "
    "con de del el en es las los no para por se su una y"
).split()
CHAIN_WORDS = 3
#: Documents that are put in order together, about.
RANGE_ROWS = 1_000
#: Stretches of about equally many ids, each of which is cut into ranges of equal width.
STRETCHES = 200


def signatures(text: Column, anchors: list[str] = ANCHORS, chain_words: int = CHAIN_WORDS) -> Column:
    """The sorted 64-bit hashes of a text's distinct signatures."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    runs = F.regexp_replace(words, f" (?:{'|'.join(anchors)})(?= )", "\n")
    chain = rf"[^ \n]+(?: [^ \n]+){{0,{chain_words - 1}}}"
    chains = F.array_distinct(F.regexp_extract_all(runs, F.lit(chain), F.lit(0)))
    return F.array_sort(F.transform(chains, lambda chain: F.xxhash64(chain)))


def fingerprint(found: Column) -> Column:
    """A set of signatures as text: 16 hexadecimal digits each, in order."""
    return F.array_join(F.transform(found, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """The Jaccard coefficient of two signature sets.

    Pairs whose set lengths alone keep it below ``least`` are not compared and count as 0."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(longer == 0, F.lit(1.0))
        .when(shorter < longer * F.lit(float(least)), F.lit(0.0))
        .otherwise(shared / (shorter + longer - shared))
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text`` with the text of the next id; the first follows the last.

    Ids (numbers) are cut into ranges that are ordered apart; far-off ids stretch the ranges only of their own
    part of the table.  The first document of each range also visits the range
    before it, as the successor of that range's last document."""
    rows = docs.select("doc_id", text_or_empty(docs).alias("text"), text_hash(docs).alias("text_hash"))
    shares = [i / STRETCHES for i in range(STRETCHES + 1)]
    count, cuts = rows.agg(F.count(F.lit(1)), F.percentile_approx("doc_id", shares, 20 * STRETCHES)).first()
    cuts = sorted({float(cut) for cut in cuts or [0]})
    parts = max(1, count // (RANGE_ROWS * len(cuts)))
    widths = [max(1.0, (after - cut) / parts) for cut, after in zip(cuts, cuts[1:])] + [1.0]
    number = F.col("doc_id").cast("double")
    stretch = F.greatest(F.size(F.filter(F.lit(cuts), lambda cut: cut <= number)), F.lit(1))
    inside = F.floor((number - F.element_at(F.lit(cuts), stretch)) / F.element_at(F.lit(widths), stretch))
    place = stretch * parts + F.greatest(F.least(inside, F.lit(parts - 1)), F.lit(0))
    rows = rows.withColumn("id_range", F.when(number.isNull(), (len(cuts) + 1) * parts).otherwise(place))

    firsts = stored(rows.groupBy("id_range").agg(F.min("doc_id").alias("first_id")), "id-ranges")
    order = Window.orderBy("id_range")  # one slim row for each range
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select(
        "first_id",
        F.col("id_range").alias("own_range"),
        F.coalesce(F.lag("id_range").over(order), F.last("id_range").over(everything)).alias("range_before"),
    )
    firsts = small_side(stored(firsts, "range-firsts"))
    visits = (rows["id_range"] == firsts["own_range"]) & rows["doc_id"].eqNullSafe(firsts["first_id"])
    visitors = rows.join(firsts, visits).select(
        "doc_id", "text", "text_hash", F.col("range_before").alias("id_range"), F.lit(True).alias("visitor")
    )
    together = rows.withColumn("visitor", F.lit(False)).unionByName(visitors)
    along = Window.partitionBy("id_range").orderBy("visitor", F.asc_nulls_last("doc_id"), "text_hash")
    return (
        together.withColumn("next_text", F.lead("text").over(along)).where("NOT visitor").select("doc_id", "text", "next_text")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: every document against itself with its last half replaced by the start
    of the next document, and against that next document.

    Returns ``doc_id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited, near_next``."""
    rows = with_next_text(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", "text", "next_text", edited.alias("edited_text")).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        "edited_text",
        signatures(F.col("text")).alias("own"),
        signatures(F.col("edited_text")).alias("edited"),
        signatures(F.col("next_text")).alias("next"),
    )
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_text",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
