"""Approximate nearest neighbours by inner product, through inverted files of pivots.

Seen from any vector, a fixed set of pivot vectors has an order: the nearest
first.  Similar vectors order the pivots alike.  The index posts each vector in
the inverted file of its nearest pivot.  A query reads the files of the pivots
nearest to it, and ranks every vector it finds there by the exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorhouse.llm.texts import stored

_FOUND = "array<struct<score:double,vec_id:bigint>>"
_FOUND_ARROW = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))


def usable(vector: str) -> Column:
    """True for vectors that have finite components only, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def indexed(vectors: DataFrame, pivots: np.ndarray, n_files: int = 1, posted: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """Add to (vec_id, vector) its ``files``: the ``n_files`` nearest pivots, nearest first.

    ``posted`` tells how many vectors each file holds.  Where the nearest files
    hold fewer than ``least`` together, all files are given.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((pivots, posted))

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        pivots, posted = shared.value
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-(_matrix(batch.column("vector")) @ pivots.T), axis=1, kind="stable").astype(np.int32)
                files = [row if posted is not None and posted[row[:n_files]].sum() < least else row[:n_files] for row in order]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), pa.array(files, pa.list_(pa.int32()))],
                    ["vec_id", "vector", "files"],
                )

    return vectors.mapInArrow(rank, "vec_id bigint, vector array<double>, files array<int>")


def _best(queries: pa.Table, posted: pa.Table, k: int) -> pa.Table:
    """For each query, the k nearest of the vectors posted in one block of one inverted file."""
    vectors, ids = _matrix(posted.column("vector")), posted.column("vec_id").to_numpy()
    found = []
    for vector in _matrix(queries.column("vector")):
        # Unlike a matrix product, this adds up every row in the same order, so equal vectors have equal scores.
        scores = np.einsum("ij,j->i", vectors, vector)
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(ids) > k else np.arange(len(ids))
        top = near[np.lexsort((ids[near], -scores[near]))[:k]]
        found.append([{"score": float(s), "vec_id": int(i)} for s, i in zip(scores[top], ids[top], strict=True)])
    return pa.table({"query": queries.column("vec_id"), "found": pa.array(found, _FOUND_ARROW)})


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    k: int = 20,
    n_pivots: int = 128,
    read_share: float = 0.75,
    block: int = 4_096,
) -> DataFrame:
    """The k vectors of largest inner product for each query: (query_id, rank, vec_id, score).

    ``queries`` has the same columns as ``vectors``.  A vector with the query's
    own id is never its neighbour.  Equal scores go to the smaller id.  Scores
    are exact, in double precision; which vectors are found is approximate.
    The pivots are a sample of ``n_pivots`` (at most 256) vectors, chosen by a
    hash of their id; every vector is indexed.  ``read_share`` is the share of
    the inverted files a query reads, nearest pivots first; if they hold too few
    vectors for k neighbours, it reads all files.  Vectors without any structure
    need a large share; clustered ones do with far less.

    Vectors that are null, zero, hold null or non-finite components, or differ
    in length from the most common length take no part, nor do null ids.
    Repeated rows count once.  Of equal vectors, the k + 1 smallest ids are
    posted, which is all a query can return.  Empty tables give no rows.  Other
    columns are not read.
    """
    spark = vectors.sparkSession
    sides = [
        side.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & usable("vector"))
        for side in (vectors, queries)
    ]
    length = sides[0].groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows, asked = [side.where(F.size("vector") == length["length"]) for side in sides]
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).collect()
    pivots = np.array([row.vector for row in sample])

    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = rows.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    posted = stored(indexed(distinct, pivots).withColumn("file", F.get("files", F.lit(0))), "neighbours-postings")
    # Equal queries are searched once, under the smallest of their ids.
    classes = stored(asked.groupBy("vector").agg(F.min("vec_id").alias("query")), "neighbours-queries")
    n_read = max(1, round(read_share * len(pivots)))
    held = np.zeros(len(pivots), np.int64)
    for row in posted.groupBy("file").count().collect():
        held[row["file"]] = row["count"]
    # One more than k, since a query may find itself.
    searched = indexed(classes.select(F.col("query").alias("vec_id"), "vector"), pivots, n_read, held, k + 1)

    # Long files and many queries are cut into blocks, and every pair of blocks meets in one task.
    # There is one count per pivot, so the table of blocks is small.
    files = posted.groupBy("file").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("blocks"))
    query_blocks = max(1, -(-classes.count() // block))
    pieces = posted.join(F.broadcast(files), "file").select(
        "file",
        F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_part"),
        "vec_id", "vector",
    )
    readers = (
        searched.withColumn("query_part", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
        .withColumn("file", F.explode("files"))
        .join(F.broadcast(files), "file")
        .select("file", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"), "query_part", "vec_id", "vector")
    )
    keys = ("file", "part", "query_part")

    def search(queries_here: pa.Table, posted_here: pa.Table) -> pa.Table:
        if not queries_here.num_rows or not posted_here.num_rows:
            return pa.table({"query": pa.array([], pa.int64()), "found": pa.array([], _FOUND_ARROW)})
        return _best(queries_here, posted_here, k + 1)

    found = readers.groupBy(*keys).cogroup(pieces.groupBy(*keys)).applyInArrow(search, f"query bigint, found {_FOUND}")
    ordered = F.array_sort(
        F.flatten(F.collect_list("found")),
        lambda a, b: F.when(a["score"] > b["score"], -1)
        .when(a["score"] < b["score"], 1)
        .otherwise(F.when(a["vec_id"] < b["vec_id"], -1).when(a["vec_id"] > b["vec_id"], 1).otherwise(0)),
    )
    best = found.groupBy("query").agg(F.slice(ordered, 1, k + 1).alias("found"))
    owners = asked.distinct().join(classes, "vector").select(F.col("vec_id").alias("query_id"), "query")
    others = owners.join(best, "query").select(
        "query_id", F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k).alias("found")
    )
    return others.select("query_id", F.posexplode("found").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score"
    )
