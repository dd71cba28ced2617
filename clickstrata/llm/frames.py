"""Small helpers the text operators share: stored intermediate tables and sample selection."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstrata.session import checkpoint_dir, workspace

#: Rows below which a slim table (a few numbers a row) may be broadcast.
BROADCAST_ROWS = 200_000


def stored(frame: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``frame`` written as Parquet to the shared work folder and read back, so that a lost
    executor costs only a reread and nothing above is computed twice."""
    spark = frame.sparkSession
    path = f"{workspace(spark, name)}/{name}"
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` with its lineage cut in the shared checkpoint folder."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def small_side(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A broadcast hint for a slim, stored ``frame`` of at most ``rows`` rows; above that Spark shuffles."""
    return F.broadcast(frame) if frame.limit(rows + 1).count() <= rows else frame


def fold_number(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds`` (a null id counts as '')."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int
) -> DataFrame:
    """At most ``rows`` labelled documents outside the held-out fold: ``doc_id, text, label``.

    The rows come in the order of a hash of their id, so any size gives an even, repeatable sample.
    They are chosen from the slim labels first; only their texts leave the scan of ``docs``."""
    chosen = (
        labels.select("doc_id", F.col(label).alias("label"))
        .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
        .where(fold_number(F.col("doc_id"), folds) != held_out)
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fitted(sample: DataFrame, columns: Sequence[str], fit: Callable[..., object]) -> object:
    """The result of ``fit(*columns)`` over a bounded ``sample`` with a ``doc_id``.

    One task holds the sample as Arrow columns and trains on them in place; only the finished model comes back.  Rows are taken in the order of
    a hash of their id."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if rows:
            table = pa.Table.from_batches(rows)
            model = cloudpickle.dumps(fit(*[table[c] for c in columns]))
            yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", *columns)
    found = ordered.mapInArrow(train, "model binary").collect()
    return cloudpickle.loads(found[0]["model"]) if found else fit(*[pa.array([]) for _ in columns])


def number_rows(column: pa.ChunkedArray | pa.Array, kind: type) -> list[np.ndarray]:
    """Each binary value as an array of numbers, without a copy."""
    return [np.frombuffer(value.as_buffer(), kind) for value in column]


def text_or_empty(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"], F.lit(""))


def text_hash(docs: DataFrame) -> Column:
    """Tells rows that share an id apart by their text."""
    return F.xxhash64(text_or_empty(docs))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns of ``docs``."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def without_copies(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``docs`` less the rows that ``judged`` (``doc_id, text_hash, kept``) does not keep, columns unchanged.

    Rows that repeat both id and text are one document; a kept one comes out once."""

    def rows(of: DataFrame, name: str) -> DataFrame:
        return small_side(stored(of.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")), name))

    def same(side: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(side["_id"]) & (text_hash(docs) == side["_hash"])

    gone = rows(judged.where("NOT kept").distinct(), "dropped-rows")
    repeated = judged.where("kept").groupBy("doc_id", "text_hash").count().where("count > 1")
    repeated = rows(repeated, "repeated-rows")
    staying = docs.join(gone, same(gone), "left_anti")
    if repeated.isEmpty():
        return staying
    mark = free_name(docs, "text_hash")
    one_each = staying.join(repeated, same(repeated), "left_semi").withColumn(mark, text_hash(docs))
    one_each = one_each.dropDuplicates(["doc_id", mark]).drop(mark)
    return staying.join(repeated, same(repeated), "left_anti").unionByName(one_each)
