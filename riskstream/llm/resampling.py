"""Draw the documents that look most like a target text collection (importance resampling).

Word n-grams are hashed into buckets, counted in the corpus and in the target, and
each bucket gets a gain: how much likelier the target is to use it.  A document's
weight is the sum of the gains of its n-grams; with Gumbel noise on top, the
highest scores are a draw without replacement in proportion to the weights.

The highest scores are found without sorting the corpus.  Each part of it reports
the median of its keys that are still in question.  The median of these medians,
weighted by the numbers of keys behind them, has at least a quarter of these on either
side, so every round settles a quarter or more, until the exact last key to
draw is known.  Only the winners are sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.llm.ranks import sorted_places
from riskstream.llm.text_arrays import ALPHANUMERIC, Words, slices, split_words, window_hashes
from riskstream.llm.workers import with_package
from riskstream.session import materialize

BUCKETS = 10_000
# Gains and noise are whole thousandths, so that sums do not depend on their order.
SCALE = 1000


def _buckets(words: Words, max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The document and the bucket of every run of 1 to ``max_words`` words."""
    rows, found = [], []
    lowered, document = words.data.tobytes().lower(), words.document
    for size in range(1, max_words + 1):
        at, hashes = window_hashes(words, size)
        _, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        spelled = (b" ".join(lowered[a:b] for a, b in zip(words.starts[k:k + size].tolist(), words.ends[k:k + size].tolist()))
                   for k in at[first].tolist())
        rows.append(document[at])
        found.append(np.fromiter((zlib.crc32(x) % buckets for x in spelled), np.int64, len(first))[back])
    return np.concatenate(rows), np.concatenate(found)


def bucket_counts(texts: DataFrame, text_column: str = "text", max_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; one number per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
            total += np.bincount(_buckets(words, max_words, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = (with_package(texts).select(F.col(text_column).alias("text")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier a bucket is in the target, each count raised by one."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(SCALE * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(key: str) -> int:
    """Gumbel noise, in thousandths, that depends on the key alone."""
    uniform = (int(hashlib.sha256(key.encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
    return math.floor(-SCALE * math.log(-math.log(uniform)))


def score_documents(documents: DataFrame, gains: np.ndarray, seed: int, id_column: str = "doc_id",
                    text_column: str = "text", max_words: int = 1) -> DataFrame:
    """Returns ``id, n_words, n_features, weight, score``, one row per document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
            rows, found = _buckets(words, max_words, len(gains))
            weight = np.zeros(batch.num_rows, np.int64)
            np.add.at(weight, rows, gains[found])
            drawn = [noise(f"{seed}:{'' if x is None else x}") for x in batch.column("id").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words.counts, pa.int64()), pa.array(np.bincount(rows, minlength=len(weight))),
                 pa.array(weight), pa.array(weight + np.array(drawn, np.int64))],
                names=["id", "n_words", "n_features", "weight", "score"])

    return (with_package(documents).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(score, "id long, n_words long, n_features long, weight long, score long"))


Key = tuple[int, int]


def _weighted_median(medians: list[tuple[Key, int]]) -> Key:
    """The least key with half of the total size at or below it."""
    half, seen = sum(size for _, size in medians) / 2, 0
    for key, size in sorted(medians):
        seen += size
        if seen >= half:
            return key
    raise ValueError("no keys")


def last_key(keys: DataFrame, wanted: int) -> Key | None:
    """The ``wanted``-th key in ascending order of ``a, b`` (longs); None if there are fewer keys.

    ``keys`` is a stored table, sorted within its files, so later rounds read little of it.
    Every round takes one pass and brings two medians per part to the driver.
    """
    low, high, pivot, below = None, None, None, 0

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([x.column(name).to_numpy() for name in ("a", "b")]) for x in batches]
        a, b = np.concatenate(parts, axis=1) if parts else np.zeros((2, 0), np.int64)
        def under(key: Key, or_equal: bool = False) -> np.ndarray:
            return (a < key[0]) | ((a == key[0]) & ((b <= key[1]) if or_equal else (b < key[1])))
        open_ = np.ones(len(a), bool)
        if low is not None:
            open_ &= ~under(low, or_equal=True)
        if high is not None:
            open_ &= under(high)
        left = open_ & under(pivot) if pivot else open_
        right = open_ & ~under(pivot, or_equal=True) if pivot else np.zeros(len(a), bool)
        rows = []
        for side, chosen in enumerate((left, right)):
            at = np.flatnonzero(chosen)
            if len(at):
                middle = at[np.lexsort((b[at], a[at]))[(len(at) - 1) // 2]]
                rows.append((side, len(at), int(a[middle]), int(b[middle])))
        rows.append((2, int(open_.sum()), None, None))
        yield pa.RecordBatch.from_pylist([dict(zip(("side", "size", "a", "b"), x)) for x in rows],
                                         schema=pa.schema([(x, pa.int64()) for x in ("side", "size", "a", "b")]))

    while True:
        rows = keys
        if low is not None:
            rows = rows.where(F.col("a") >= low[0])
        if high is not None:
            rows = rows.where(F.col("a") <= high[0])
        sides: dict[int, list[tuple[Key, int]]] = {0: [], 1: [], 2: []}
        for side, size, a, b in with_package(rows).mapInArrow(halves, "side long, size long, a long, b long").collect():
            sides[side].append(((a, b), size))
        less, more, every = (sum(size for _, size in sides[x]) for x in range(3))
        if pivot is None:
            if every < wanted or wanted < 1:
                return None
            pivot = _weighted_median(sides[0])
        elif below + less >= wanted:
            high, pivot = pivot, _weighted_median(sides[0])
        elif below + every - more >= wanted:
            return pivot
        else:
            low, pivot, below = pivot, _weighted_median(sides[1]), below + every - more


def resample(documents: DataFrame, target: DataFrame, percent: int, seed: int, least_words: int = 20,
             id_column: str = "doc_id", text_column: str = "text", target_text_column: str = "text",
             max_words: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Returns ``id, n_features, weight, score, rank``, one row per document.

    Words are runs of letters and digits of the text in lower case (A to Z).  Of the
    documents with ``least_words`` or more, ``percent`` in a hundred (rounded down) are
    drawn: those with the highest scores, of equal ones the smallest id.  ``rank`` counts
    them from 1 and is null for all others.  The draw depends on ids, texts and seed
    alone.  Ids are integers; a null id comes first among equal scores and is drawn as an
    empty one.  Repeated rows each count as a document.  Null texts have no words and weight 0.
    """
    gains = bucket_gains(bucket_counts(documents, text_column, max_words, buckets),
                         bucket_counts(target, target_text_column, max_words, buckets))
    scored = materialize(score_documents(documents, gains, seed, id_column, text_column, max_words)
                         .sortWithinPartitions(F.desc("score")), "resampling")
    fit = F.col("n_words") >= least_words
    wanted = scored.where(fit).count() * percent // 100
    a, b = -F.col("score"), F.coalesce("id", F.lit(-2 ** 63))
    last = last_key(scored.where(fit).select(a.alias("a"), b.alias("b")), wanted)
    columns = ["id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = fit & ((a < last[0]) | ((a == last[0]) & (b <= last[1])))
    winners = sorted_places(scored.where(drawn).withColumn("all", F.lit(0)), "all", [F.desc("score"), F.col("id")], "resampling")
    # Repeated rows can share the last key.
    rank = F.when(F.col("place") < wanted, F.col("place") + 1)
    return (winners.select(*columns, rank.alias("rank"))
            .unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))))
