"""Apply a function to every document together with the next one, in the order of their ids.

Documents are range-partitioned and sorted by id, so a task meets most pairs in its own stream and holds two chunks of text
at most. Only the pair across two partitions is left over: each partition hands on its first and its last document, and a
small join by partition number completes them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystack.llm.words import chunks

#: From a list of texts and one of the texts after them, the columns of the result, as Arrow arrays.
PairFunction = Callable[[list[str], list[str]], list[pa.Array]]

_EDGE = "edge struct<part:int,first:string,doc_id:long,last:string>"


def map_with_next(documents: DataFrame, compute: PairFunction, schema: str) -> DataFrame:
    """``doc_id`` and the columns of ``schema`` for every row of ``documents``, which needs ``doc_id`` and ``text``.

    ``compute`` gets some texts and for each the text of the document with the next higher id; after the last comes the
    first again, so a single document follows itself. Null texts count as empty. Rows of one id follow one another in
    any order, those without an id come first. Other columns are ignored.
    """
    names = documents.sparkSession.createDataFrame([], schema).columns
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    edge_kind = pa.struct([("part", pa.int32()), ("first", pa.string()), ("doc_id", pa.int64()), ("last", pa.string())])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = held = None
        kinds: list[pa.DataType] = [a.type for a in compute([], [])]
        for chunk in chunks(batches, "text"):
            ids, found = chunk.column("doc_id").to_pylist(), chunk.column("text").to_pylist()
            if held is None:
                first = found[0]
            else:
                ids, found = [held[0], *ids], [held[1], *found]
            held = ids[-1], found[-1]
            if len(ids) > 1:
                columns = compute(found[:-1], found[1:])
                yield pa.record_batch([pa.array(ids[:-1], pa.int64()), *columns, pa.nulls(len(ids) - 1, edge_kind)], names=["doc_id", *names, "edge"])
        if held is not None:
            edge = {"part": TaskContext.get().partitionId(), "first": first, "doc_id": held[0], "last": held[1]}
            yield pa.record_batch([pa.nulls(1, pa.int64()), *(pa.nulls(1, k) for k in kinds), pa.array([edge], edge_kind)], names=["doc_id", *names, "edge"])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "last"):
            columns = compute(chunk.column("last").to_pylist(), chunk.column("first").to_pylist())
            yield pa.record_batch([chunk.column("doc_id"), *columns], names=["doc_id", *names])

    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    stored = ordered.mapInArrow(within, f"doc_id long, {schema}, {_EDGE}").checkpoint()
    edges = stored.where("edge is not null").select("edge.*")
    # One number for each partition that has rows.
    parts = edges.select("part")
    following = F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy(F.lit(0))))
    pairs = edges.drop("first").join(parts.select("part", following.alias("next")), "part")
    pairs = pairs.join(edges.select(F.col("part").alias("next"), "first"), "next").select("doc_id", "last", "first")
    return stored.where("edge is null").drop("edge").unionByName(pairs.mapInArrow(across, f"doc_id long, {schema}"))
