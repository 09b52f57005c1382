"""Nearest neighbours by inner product, with partitions learned from a neighbour graph.

1. *Fit*, on a bounded sample: the graph of each sampled vector's nearest neighbours is
   cut into parts of equal size with few edges between them, and a small classifier
   learns which parts a vector's neighbours lie in.  A share of the sample that the
   classifier does not see tells how many of its most probable parts a query has to ask.
2. *Index*: every vector goes to the part that the classifier finds most probable.
3. *Search*: a query goes to its several most probable parts, where it is compared
   with every vector exactly; the best of all parts are its neighbours.

Vectors and queries of one part meet in blocks of bounded size, however uneven the parts are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from riskstream.llm.workers import with_package
from riskstream.session import materialize

# Vectors that the model is fitted on, and how many of them a part needs at least.
SAMPLE, SAMPLE_OF_PART = 20_000, 100
GRAPH_NEIGHBOURS = 10
# Share of the neighbours in the sample that the asked parts must hold.
RECALL = 0.97
HIDDEN, EPOCHS, BATCH = 128, 12, 256
# A part may be so much larger than the mean.
SLACK = 1.05
# Vectors and queries compared at once.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 10_000


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not zero, and every component finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _with_part(rows: DataFrame) -> StructType:
    return StructType([*rows.schema, StructField("part", IntegerType())])


def _matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _neighbour_graph(sample: np.ndarray, spark) -> np.ndarray:
    """The nearest other members of the sample for each one, found block by block in Spark tasks."""
    count = min(GRAPH_NEIGHBOURS, len(sample) - 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("id").to_numpy()
            for at in range(0, len(rows), 500):
                some = rows[at:at + 500]
                near = sample[some] @ sample.T
                near[np.arange(len(some)), some] = -np.inf
                best = np.argpartition(-near, count - 1, axis=1)[:, :count]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(some, count)), pa.array(best.reshape(-1))], names=["a", "b"])

    edges = with_package(spark.range(len(sample))).mapInArrow(find, "a long, b long").toPandas()
    return edges.sort_values("a", kind="stable")["b"].to_numpy().reshape(-1, count)


def _cut_graph(sample: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """The part of each member: equal parts with few edges between them.

    Halving along the directions of greatest spread gives balanced parts to begin with;
    then members move to the part that holds most of their neighbours while it has room.
    """
    part = np.zeros(len(sample), np.int64)
    open_ = [(np.arange(len(sample)), 0, parts)]
    while open_:
        rows, first, count = open_.pop()
        if count == 1:
            part[rows] = first
            continue
        centred = sample[rows] - sample[rows].mean(axis=0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order, cut = np.argsort(along, kind="stable"), len(rows) * (count // 2) // count
        open_ += [(rows[order[:cut]], first, count // 2), (rows[order[cut:]], first + count // 2, count - count // 2)]
    room = math.ceil(SLACK * len(sample) / parts)
    both = np.concatenate([np.repeat(np.arange(len(sample)), graph.shape[1]), graph.reshape(-1)])
    others = np.concatenate([graph.reshape(-1), np.repeat(np.arange(len(sample)), graph.shape[1])])
    for _ in range(20):
        votes = np.bincount(both * parts + part[others], minlength=len(sample) * parts).reshape(-1, parts)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(len(sample)), best] - votes[np.arange(len(sample)), part]
        moving = np.flatnonzero(gain > 0)
        moving = moving[np.lexsort((-gain[moving], best[moving]))]
        rank = np.arange(len(moving)) - np.searchsorted(best[moving], best[moving])
        moving = moving[rank < (room - np.bincount(part, minlength=parts))[best[moving]]]
        if not len(moving):
            break
        part[moving] = best[moving]
    return part


@dataclass
class Router:
    """A classifier with one hidden layer, and the probability that the asked parts must add up to."""

    layers: list[np.ndarray]
    mass: float = 1.0

    @property
    def parts(self) -> int:
        return len(self.layers[3])

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        scores = np.maximum(_scaled(vectors) @ inner + inner_bias, 0) @ outer + outer_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def asked(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of row and part: the most probable parts until their probabilities add up to ``mass``."""
        order, before = _ranked(self.probabilities(vectors))
        rows, places = np.nonzero(before < self.mass)
        return rows, order[rows, places]


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors of equal length: the neighbours of a query do not depend on its length."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * math.sqrt(vectors.shape[1])


def _ranked(probabilities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parts by falling probability, and the sum of the probabilities before each."""
    order = np.argsort(-probabilities, axis=1, kind="stable")
    ranked = np.take_along_axis(probabilities, order, axis=1)
    return order, np.concatenate([np.zeros((len(order), 1)), np.cumsum(ranked, axis=1)[:, :-1]], axis=1)


def _train_router(sample: np.ndarray, targets: np.ndarray) -> Router:
    """Fit the classifier to the parts of each member's neighbours (rows that add up to 1) with Adam."""
    draw = np.random.default_rng(11)
    size, parts = sample.shape[1], targets.shape[1]
    layers = [draw.normal(0, math.sqrt(2 / size), (size, HIDDEN)), np.zeros(HIDDEN),
              draw.normal(0, math.sqrt(1 / HIDDEN), (HIDDEN, parts)), np.zeros(parts)]
    router, inputs = Router(layers), _scaled(sample)
    first, second, step = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers], 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(sample))
        for at in range(0, len(order), BATCH):
            rows, step = order[at:at + BATCH], step + 1
            inner = np.maximum(inputs[rows] @ layers[0] + layers[1], 0)
            error = (router.probabilities(sample[rows]) - targets[rows]) / len(rows)
            back = error @ layers[2].T * (inner > 0)
            for i, slope in enumerate((inputs[rows].T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0))):
                first[i] += 0.1 * (slope - first[i])
                second[i] += 0.01 * (slope ** 2 - second[i])
                layers[i] -= 0.003 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
    return router


def fit_router(sample: np.ndarray, parts: int, spark, recall: float = RECALL) -> Router:
    """Learn the parts of a sample of vectors, and how many of them a query must ask."""
    if parts < 2:
        return Router([np.zeros((sample.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    graph = _neighbour_graph(sample, spark)
    part = _cut_graph(sample, graph, parts)
    seen = np.concatenate([part[graph], part[:, None]], axis=1)
    targets = np.bincount((np.arange(len(sample))[:, None] * parts + seen).reshape(-1), minlength=len(sample) * parts)
    held = np.arange(len(sample)) % 10 == 0
    router = _train_router(sample[~held], targets.reshape(-1, parts)[~held] / seen.shape[1])
    # Neighbours lie where the index will put them: in the part most probable for them.
    home = router.probabilities(sample).argmax(axis=1)
    order, before = _ranked(router.probabilities(sample[held]))
    place = np.argsort(order, axis=1)
    needed = np.take_along_axis(before, np.take_along_axis(place, home[graph[held]], axis=1), axis=1)
    # A part is asked if the probabilities before it add up to less.
    router.mass = float(np.nextafter(np.quantile(needed, recall, method="higher"), 2))
    return router


@dataclass
class NeighbourIndex:
    """Every usable vector with its part, and the router that finds the parts for a query."""

    router: Router
    size: int
    vectors: DataFrame


def build_index(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                sample_rows: int = SAMPLE, recall: float = RECALL) -> NeighbourIndex:
    """Index all vectors; the model is fitted on ``sample_rows`` of them at most.

    The number of parts grows with the square root of the number of vectors as long as
    the sample can teach them.  Null vectors, zero vectors and those with a null or
    non-finite component are left out, and so are vectors of another length than most of the sample's.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")) \
        .where(usable(F.col("vector")) & F.col("id").isNotNull())
    # Hashes choose the sample, so it is the same in every run and free of the order of ids.
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()["vector"]
    lengths = np.array([len(x) for x in drawn], np.int64)
    size = int(np.bincount(lengths).argmax()) if len(lengths) else 1
    sample = _matrix(drawn.filter(pa.array(lengths == size)), size) if len(lengths) else np.zeros((0, size))
    count = rows.count() if len(lengths) == sample_rows else len(lengths)
    router = fit_router(sample, max(1, min(math.ceil(math.sqrt(count) / 10), len(sample) // SAMPLE_OF_PART)), spark, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = router.probabilities(_matrix(batch.column("vector"), size)).argmax(axis=1) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(part, pa.int32())],
                                             names=["id", "vector", "part"])

    return NeighbourIndex(router, size, materialize(
        with_package(rows.where(F.size("vector") == size)).mapInArrow(place, _with_part(rows)), "neighbours"))


def _nearest(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
             count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, id and inner product of each query's nearest vectors; equal ones by id; never its own id."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    # Of equal vectors only the first ids can be among the nearest, one more for the query's own.
    _, same = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").reshape(-1), return_inverse=True)
    grouped = np.argsort(same, kind="stable")
    copy = np.arange(len(same)) - np.searchsorted(same[grouped], same[grouped])
    kept = np.sort(grouped[copy <= count])
    vectors, ids = vectors[kept], ids[kept]
    found = []
    for at in range(0, len(queries), 256):
        some, own = queries[at:at + 256], query_ids[at:at + 256]
        near = some @ vectors.T
        near[own[:, None] == ids] = -np.inf
        least = np.partition(near, -min(count, len(ids)), axis=1)[:, -min(count, len(ids))]
        rows, places = np.nonzero((near >= least[:, None] - 1e-9 * np.abs(least[:, None])) & (near > -np.inf))
        # Products are summed anew in one fixed order, so that equal vectors get equal scores in every block.
        score = (some[rows] * vectors[places]).sum(axis=1)
        best = np.lexsort((ids[places], -score, rows))
        rank = np.arange(len(best)) - np.searchsorted(rows[best], rows[best])
        best = best[rank < count]
        found.append((own[rows[best]], ids[places[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def search_index(index: NeighbourIndex, queries: DataFrame, count: int, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """Returns ``query_id, rank, id, score``: the ``count`` nearest vectors found for each query, nearest first.

    A query's own id is never among them; ties go to the smaller id.  ``score`` is the
    inner product in double precision.  Queries that cannot be compared have no rows;
    of repeated ids the nearest row counts.
    """
    router, size = index.router, index.size

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, parts = router.asked(_matrix(batch.column("vector"), size))
                yield pa.RecordBatch.from_arrays([*(batch.column(x).take(pa.array(rows)) for x in ("id", "vector")),
                                                  pa.array(parts, pa.int32())], names=["id", "vector", "part"])

    rows = queries.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")) \
        .where(usable(F.col("vector")) & (F.size("vector") == size) & F.col("id").isNotNull())
    asked = materialize(with_package(rows).mapInArrow(route, _with_part(rows)), "neighbours")

    # One row per part, of which there are few.
    sizes = (index.vectors.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("row_blocks"))
             .join(asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks")), "part"))
    last = [F.col(x) - 1 for x in ("row_blocks", "query_blocks")]
    zero = F.lit(0).cast("long")
    vectors = (index.vectors.join(F.broadcast(sizes), "part")
               .withColumn("row_block", F.pmod(F.xxhash64("id"), "row_blocks"))
               .withColumn("query_block", F.explode(F.sequence(zero, last[1]))))
    asked = (asked.join(F.broadcast(sizes), "part").withColumn("query_block", F.pmod(F.xxhash64("id"), "query_blocks"))
             .withColumn("row_block", F.explode(F.sequence(zero, last[0]))))
    blocks = ["part", "row_block", "query_block"]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            query, found, score = _nearest(_matrix(left["vector"], size), left["id"].to_numpy(),
                                           _matrix(right["vector"], size), right["id"].to_numpy(), count)
        else:
            query, found, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return pa.table({"query_id": query, "id": found, "score": score})

    near = (vectors.select(*blocks, "id", "vector").groupBy(*blocks).cogroup(asked.select(*blocks, "id", "vector").groupBy(*blocks))
            .applyInArrow(compare, "query_id long, id long, score double")
            .groupBy("query_id", "id").agg(F.max("score").alias("score")))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", best).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")
