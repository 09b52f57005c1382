"""Join documents whose word n-grams have a Jaccard similarity above a threshold.

Equal word sequences are one class and compared once.  Classes that agree on a
band of MinHash values meet at the band's smallest class.  There, pairs are
compared a few MinHash values at a time: given the matches so far, the
probability that the pair reaches the threshold follows a beta distribution, and
a pair leaves when it falls below the tolerance.  The rest are verified exactly.
Pairs are never written out: each meeting returns the number of links of its
members and a spanning forest of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.llm.text_arrays import (ALPHANUMERIC, Words, sequence_hashes, slices, split_words,
                                         window_hashes)
from riskstream.llm.workers import with_package
from riskstream.operators.components import connected_components
from riskstream.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Classes at exactly the threshold share no band with probability (1 - 0.8 ** 5) ** 32, about 3 in a million.
BANDS, BAND_VALUES = 32, 5
TOLERANCE = 1e-6
# Members of one meeting compared at once; larger meetings are split into blocks, and each pair of blocks meets.
BLOCK_MEMBERS = 1000
# Parts in which the members of one meeting learn their number of blocks.
MEETING_PARTS = 64

_RANDOM = np.random.default_rng(6)
_FACTORS = _RANDOM.integers(0, 2**31, BANDS * BAND_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 2**32, BANDS * BAND_VALUES, dtype=np.uint32)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of all texts, and where those of each text start.

    A text of fewer words is one n-gram.
    """
    at, hashes = window_hashes(words, SHINGLE_WORDS)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    if len(short):
        at = np.concatenate([at, words.first[short]])
        order = np.argsort(at, kind="stable")
        at, hashes = at[order], np.concatenate([hashes, sequence_hashes(words)[short, 0]])[order]
    return hashes, np.searchsorted(at, words.first)


def _signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values (texts by BANDS * BAND_VALUES); texts without n-grams must be left out."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), len(_FACTORS)), np.uint32)
    work = np.empty_like(values)
    for column, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
        np.multiply(values, factor, out=work)
        np.bitwise_xor(work, offset, out=work)
        out[:, column] = np.minimum.reduceat(work, starts)
    return out


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """A 64-bit key of each band of each text."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), 1))
    for value in range(BAND_VALUES):
        keys = (keys ^ signatures[:, value::BAND_VALUES]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def least_matches(seen: int) -> int:
    """Fewest matches among ``seen`` MinHash values that leave a pair in the race.

    With a uniform prior, m matches make the similarity Beta(m + 1, seen - m + 1)
    distributed; its mass above the threshold is a binomial sum.
    """
    mass = 0.0
    for matches in range(seen + 1):
        mass += comb(seen + 1, matches) * SIMILARITY ** matches * (1 - SIMILARITY) ** (seen + 1 - matches)
        if mass >= TOLERANCE:
            return matches
    return seen


# Values compared in each step of a pair, and the matches it then needs to stay.
STEPS = [(at, at + 2 * BAND_VALUES, least_matches(at + 2 * BAND_VALUES))
         for at in range(0, BANDS * BAND_VALUES, 2 * BAND_VALUES)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 2 << 20):
        words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
        filled = np.flatnonzero(words.counts > 0)
        hashes, starts = _shingles(words)
        keys = _band_keys(_signatures(hashes, starts[filled])) if len(filled) else np.zeros((0, BANDS), np.int64)
        ends = np.concatenate([[0], np.cumsum(np.where(words.counts > 0, BANDS, 0))]).astype(np.int32)
        content = pa.Array.from_buffers(pa.binary(16), batch.num_rows, [None, pa.py_buffer(sequence_hashes(words))])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(x) for x in ("id", "row", "text_hash")), content.cast(pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1)))],
            names=["id", "row", "text_hash", "content", "bands"])


def _meet(table: pa.Table) -> pa.Table:
    """Compare the members of each meeting in the table; a row is one class in one meeting."""
    keys = ["leader", "low", "high", "class"]
    table = table.sort_by([(x, "ascending") for x in keys])
    # Repeated rows of the documents bring a class twice.
    places = np.stack([table[x].to_numpy() for x in keys])
    table = table.filter(pa.array(np.append(True, (np.diff(places) != 0).any(axis=0))))
    leader, low, high, ids = (table[x].to_numpy() for x in keys)
    block, weight = table["block"].to_numpy(), table["copies"].to_numpy()
    leaders = table["leaders"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    meeting = np.cumsum(np.append(True, (np.diff(np.stack([leader, low, high])) != 0).any(axis=0)))
    ends = np.searchsorted(meeting, meeting, side="right")

    words = split_words(table["text"].combine_chunks(), ALPHANUMERIC, lower=True)
    hashes, starts = _shingles(words)
    signatures = _signatures(hashes, starts[:-1])
    bands = _band_keys(signatures)
    grams = [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]
    sizes = np.array([len(x) for x in grams])
    names, local = np.unique(np.concatenate(grams), return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    mark = np.zeros(len(names), bool)
    links, tree = np.zeros(len(ids), np.int64), np.arange(len(ids))
    edges: list[tuple[int, int]] = []
    for one, end in enumerate(ends):
        others = np.arange(one + 1, end)
        if low[one] != high[one]:
            others = others[block[others] != block[one]]
        shared = bands[others] == bands[one]
        # A pair that shares several bands is compared where the first of them meets.
        others = others[shared.any(axis=1) & (leaders[one][shared.argmax(axis=1)] == leader[one])]
        matches = np.zeros(len(others), np.int64)
        for first, last, least in STEPS:
            matches += (signatures[others, first:last] == signatures[one, first:last]).sum(axis=1)
            others, matches = others[matches >= least], matches[matches >= least]
        if not len(others):
            continue
        own = local[begins[one]:begins[one] + sizes[one]]
        mark[own] = True
        stops = np.cumsum(sizes[others])
        at = np.arange(stops[-1]) + np.repeat(begins[others] - stops + sizes[others], sizes[others])
        common = np.add.reduceat(mark[local[at]], stops - sizes[others], dtype=np.int64)
        mark[own] = False
        others = others[common >= SIMILARITY * (sizes[others] + sizes[one] - common) - 1e-9]
        links[one] += weight[others].sum()
        links[others] += weight[one]
        for root in np.unique(tree[others]):
            if root != tree[one]:
                edges.append((int(ids[one]), int(ids[root])))
                tree[tree == root] = tree[one]
    linked = np.flatnonzero(links)
    return pa.table({
        "a": np.concatenate([ids[linked], np.array([a for a, _ in edges], np.int64)]),
        "b": pa.array([None] * len(linked) + [b for _, b in edges], pa.int64()),
        "links": np.concatenate([links[linked], np.zeros(len(edges), np.int64)])})


def join_similar(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Near-duplicate classes: one row per document with ``id, class_id, n_links`` and more.

    Two documents are linked when the Jaccard similarity of their sets of five
    consecutive words (letters and digits, A to Z in lower case) is at least 0.8.
    ``n_links`` is the number of other documents linked to this one, copies
    included, and ``class_id`` the smallest id among all that are connected by
    links.  Texts of one to four words are compared as a whole.  Null texts and
    texts without words have no links and are their own class.  Ids are integers;
    a repeated row counts as a copy.  A row without an id has no class.
    ``first_of_class`` holds for exactly one row of each class, and ``text_hash``
    tells rows with the same id apart.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = with_package(documents).select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"),
                            text.alias("text"))
    sketched = materialize(
        rows.select("id", F.monotonically_increasing_id().alias("row"), "text_hash", "text")
        .mapInArrow(_sketch, "id long, row long, text_hash long, content binary, bands array<long>"), "near-join")
    classes = materialize(
        sketched.where("size(bands) > 0 AND id IS NOT NULL").groupBy("content")
        .agg(F.min(F.struct("id", "row", "text_hash")).alias("one"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
        .withColumn("class", F.col("one.row")), "near-join")

    members = classes.select("class", F.posexplode("bands").alias("band", "key"))
    meetings = members.groupBy("key").agg(F.min("class").alias("leader"), F.count("*").alias("n")).where("n > 1")
    shared = materialize(members.join(meetings, "key").select("class", "band", "leader"), "near-join")
    # Only meetings of several blocks are listed, once for each part of their members.
    blocks = (shared.groupBy("leader").agg(F.ceil(F.count_distinct("class") / BLOCK_MEMBERS).alias("blocks"))
              .where("blocks > 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(MEETING_PARTS - 1)))))
    own = F.pmod(F.xxhash64("class"), F.col("blocks"))
    part = F.pmod(F.hash("class"), F.lit(MEETING_PARTS))
    visits = (shared.withColumn("part", part).join(blocks, ["leader", "part"], "left").fillna(1, "blocks").withColumn("block", own).groupBy("class").agg(
        F.map_from_entries(F.collect_list(F.struct("band", "leader"))).alias("at"),
        F.collect_set(F.struct("leader", "block", "blocks")).alias("visits")))
    invited = (classes.select("class", "copies", "one.id", "one.text_hash").join(visits, "class").select(
        "class", "copies", "id", "text_hash", "visits",
        F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda x: F.coalesce(F.try_element_at("at", x), F.lit(-1)))
        .alias("leaders")))
    invited = materialize(invited, "near-join")
    tables = int(invited.agg(F.sum(F.aggregate("visits", F.lit(0).cast("long"), lambda n, x: n + x["blocks"]))).first()[0] or 0)
    met = (rows.join(invited, ["id", "text_hash"])
           .select("class", "copies", "text", "leaders", F.explode("visits").alias("visit"))
           .select("class", "copies", "text", "leaders", "visit.leader", "visit.block",
                   F.explode(F.sequence(F.lit(0).cast("long"), F.col("visit.blocks") - 1)).alias("other"))
           .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
           .groupBy(F.pmod(F.xxhash64("leader", "low", "high"), F.lit(tables // BLOCK_MEMBERS + 1)).alias("table"))
           .applyInArrow(_meet, "a long, b long, links long"))
    met = materialize(met, "near-join")

    links = met.where("b IS NULL").groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    component = connected_components(met.where("b IS NOT NULL").select("a", "b"))
    named = (classes.select("class", "content", "copies", "one.id").join(links, "class", "left")
             .join(component.withColumnRenamed("node", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class")))
    least = named.groupBy("component").agg(F.min("id").alias("class_id"), F.min(F.struct("id", "class")).alias("first"))
    named = named.join(least, "component").select(
        "content", "class_id", F.col("first.class").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = (sketched.where("size(bands) > 0 AND id IS NOT NULL").select("id", "row", "text_hash", "content")
             .join(named, "content").withColumn("first_of_class", F.col("row") == F.col("first")))
    alone = sketched.where("size(bands) = 0 OR id IS NULL").select(
        "id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), "text_hash",
        F.lit(True).alias("first_of_class"))
    return found.select(alone.columns).unionByName(alone)


def drop_similar(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, unchanged, with one of each near-duplicate class: that with the smallest id.

    Rows without an id all stay; of repeated rows one does.
    """
    kept = (join_similar(documents, id_column, text_column).where("first_of_class AND id IS NOT NULL")
            .select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")))
    # Whole rows travel as one struct, so no column of theirs can clash with those of the join.
    rows = documents.select(F.struct(*(documents[f"`{c}`"] for c in documents.columns)).alias("_row"),
                            F.col(id_column).cast("long").alias("_id"),
                            F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("_hash"))
    # The distinct rows are found where the join has put them.
    once = rows.join(kept, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"])
    return once.unionByName(rows.where("_id IS NULL")).select("_row.*")
