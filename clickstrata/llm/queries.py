"""Named jobs over a folder of Parquet tables, one for each text operator.

Each takes a SparkSession and the folder that holds ``documents.parquet`` or ``embeddings.parquet`` and, where
labels are learned, ``labels.parquet``; each reads whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrata.llm import exact_duplicates as exact
from clickstrata.llm import (
    languages, mixing, nearest, packing, pseudo_likelihood, quality, simhash, spelling, spot_signatures, toxicity,
    vector_codes,
)
from clickstrata.llm.frames import fold_number
from clickstrata.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; every fifth document, by a hash of its id, is never learned from."""
    docs = read_table(spark, tables, "documents")
    found = languages.document_languages(docs, languages.fit_languages(docs, folds=5, held_out=0))
    return found.select("doc_id", _held_out(5, 0), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document; every third one, by a hash of its id, is never learned from."""
    docs = read_table(spark, tables, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, tables, "labels"), folds=3, held_out=1)
    found = toxicity.toxicity_scores(docs, model).withColumnRenamed("toxicity", "score")
    return found.select("doc_id", _held_out(3, 1), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document; every fifth one, by a hash of its id, is never learned from."""
    docs = read_table(spark, tables, "documents")
    model = quality.fit_quality(docs, read_table(spark, tables, "labels"), folds=5, held_out=0)
    found = quality.quality_scores(docs, model).withColumnRenamed("quality", "score")
    return found.select("doc_id", _held_out(5, 0), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _held_out(folds: int, fold: int) -> Column:
    return (fold_number(F.col("doc_id"), folds) == fold).alias("held_out")


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the copy that stays, its group's size and its text's SHA-256."""
    found = exact.exact_duplicates(read_table(spark, tables, "documents"), every_digest=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return packing.packed_documents(read_table(spark, tables, "documents"), tokenizer_file())


def simhash_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's 64-bit fingerprint and the smallest id it is linked to."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix with the standard weights takes."""
    mix = mixing.mix_sources(read_table(spark, tables, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def word_pseudo_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document's words are, each given its neighbours on both sides."""
    return pseudo_likelihood.pseudo_likelihoods(read_table(spark, tables, "documents"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint, and how alike it stays to an edited text and to the next document."""
    found = spot_signatures.edited_fingerprints(read_table(spark, tables, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    return nearest.nearest_neighbours(read_table(spark, tables, "embeddings"), every=20, k=20)


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector as eight codebook entries, with what the code loses."""
    return vector_codes.vector_codes(read_table(spark, tables, "embeddings"))


def word_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Every longer word of the documents with the common spelling it is a variant of.

    One word in 199 loses a letter on the way, so that every text has misspellings to find."""
    return spelling.spelling_variants(spelling.word_counts(read_table(spark, tables, "documents"), delete_every=199))
