"""Remove passages that already stand in an earlier document.

1. *Confirm recurring passages.*  Hashes of all windows of 13 words are dealt out
   by value; where several documents hold a window, each later one is linked to an
   earlier one.  Repeats within a slice of the corpus are linked on the spot, so a
   passage that half of all documents share sends one hash per slice.
2. *Compile automata.*  The earlier documents are dealt into shards.  Their windows that
   recur in the shard's later documents are spelled word by word and compiled into
   Aho-Corasick automata of bounded size.
3. *Stream the documents.*  Every linked document streams through the automata of
   its shards, which find each place where such a window stands; these words go.

A shard that very many documents are linked to is split: every part has all of its
earlier documents and a share of the later ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.llm.text_arrays import VISIBLE, Words, slices, split_words, window_hashes
from riskstream.llm.workers import with_package
from riskstream.session import materialize

WINDOW_WORDS = 13
# Words are spelled with letters of this alphabet, which keeps the automaton's steps short.
ALPHABET = 250
# Windows in one automaton (about 2 kB each).
AUTOMATON_WINDOWS = 50_000
# Windows compared by one task at a time (about 40 bytes each).
GROUP_WINDOWS = 2_000_000
# Earlier documents of a shard, and text of later ones (in bytes) that one task streams.
SHARD_DOCUMENTS, PART_BYTES = 500, 16 << 20
# The corpus text (in bytes) for which a window may be expected.
WINDOW_BYTES = 6


def _links(later: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs in which the second id is the smaller one."""
    at = np.flatnonzero(earlier < later)
    later, earlier = later[at], earlier[at]
    order = np.lexsort((earlier, later))
    later, earlier = later[order], earlier[order]
    new = np.ones(len(order), bool)
    new[1:] = (later[1:] != later[:-1]) | (earlier[1:] != earlier[:-1])
    return later[new], earlier[new]


def _first_holders(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes with the smallest id of each, and that id for every entry."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else order
    least = np.minimum.reduceat(ids[order], starts) if len(order) else ids
    of = np.empty(len(ids), np.int64)
    of[order] = np.repeat(least, np.diff(np.append(starts, len(order))))
    return ordered[starts], least, of


def _deal(groups: int):
    """Window hashes by group, and the links found within a slice (as rows without hashes)."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), VISIBLE)
            at, hashes = window_hashes(words, WINDOW_WORDS)
            ids = batch.column("id").to_numpy()[words.document[at]]
            hashes, first, of = _first_holders(hashes, ids)
            later, earlier = _links(ids, of)
            group = hashes % np.uint64(groups)
            # Ordered by document within a group, equal ids stand together and compress well.
            order = np.lexsort((first, group))
            hashes, first = hashes[order], first[order]
            bounds = np.searchsorted(group[order], np.arange(groups + 1, dtype=np.uint64))
            used = np.flatnonzero(np.diff(bounds))
            parts = [(int(g), hashes[bounds[g]:bounds[g + 1]].tobytes(), first[bounds[g]:bounds[g + 1]].tobytes(), b"")
                     for g in used]
            if len(later):
                parts.append((int(later[0]) % groups, b"", later.tobytes(), earlier.tobytes()))
            columns = list(zip(*parts)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32())] + [pa.array(x, pa.binary()) for x in columns[1:]],
                                             names=["group", "hashes", "ids", "earlier"])

    return deal


def _link(table: pa.Table) -> pa.Table:
    """Links of one group of windows, together with those that came along, packed by the group of the later document."""
    rows = list(zip(table["hashes"].to_pylist(), table["ids"].to_pylist(), table["earlier"].to_pylist()))
    hashes = np.frombuffer(b"".join(h for h, _, _ in rows), np.uint64)
    ids = np.frombuffer(b"".join(i for h, i, _ in rows if h), np.int64)
    later, earlier = _links(ids, _first_holders(hashes, ids)[2])
    found = np.frombuffer(b"".join(i for h, i, _ in rows if not h), np.int64)
    later = np.concatenate([later, found])
    earlier = np.concatenate([earlier, np.frombuffer(b"".join(e for _, _, e in rows), np.int64)])
    groups = table["groups"][0].as_py()
    order = np.argsort(later % groups, kind="stable")
    later, earlier = later[order], earlier[order]
    bounds = np.searchsorted(later % groups, np.arange(groups + 1))
    used = np.flatnonzero(np.diff(bounds))
    return pa.table({"group": pa.array(used, pa.int32()),
                     "later": pa.array([later[bounds[g]:bounds[g + 1]].tobytes() for g in used], pa.binary()),
                     "earlier": pa.array([earlier[bounds[g]:bounds[g + 1]].tobytes() for g in used], pa.binary())})


def _merge(table: pa.Table) -> pa.Table:
    """The distinct links of one group of later documents: copies are found once per group of windows."""
    later, earlier = _links(*(np.frombuffer(b"".join(table[x].to_pylist()), np.int64) for x in ("later", "earlier")))
    return pa.table({"later": later, "earlier": earlier})


def _among(values: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which ascending values are among those listed, which ascend too."""
    return listed[np.minimum(np.searchsorted(listed, values), len(listed) - 1)] == values


def _automata(words: Words, at: np.ndarray, first: np.ndarray) -> Iterator[tuple[object, str, int]]:
    """Automata of the windows that begin at ``at``, each with the text to stream and its letters per word.

    A window's value is its entry in ``first``, the smallest id of the documents with it.
    Words outside these windows are all spelled alike, with a letter of their own, so nothing matches across them.
    """
    import ahocorasick
    distinct, word = np.unique(words.hashes, return_inverse=True)
    for low in range(0, len(at), AUTOMATON_WINDOWS):
        some, least = at[low:low + AUTOMATON_WINDOWS], first[low:low + AUTOMATON_WINDOWS]
        used = np.zeros(len(distinct), bool)
        used[word[some[:, None] + np.arange(WINDOW_WORDS)]] = True
        number = np.cumsum(used) - 1
        letters = 1
        while ALPHABET ** letters <= number[-1]:
            letters += 1
        spelling = np.stack([np.where(used, number // ALPHABET ** k % ALPHABET + 1, 0) for k in range(letters)], axis=1)
        text = spelling.astype(np.uint8)[word].tobytes().decode("latin-1")
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for start, value in zip((letters * some).tolist(), least.tolist()):
            automaton.add_word(text[start:start + letters * WINDOW_WORDS], value)
        automaton.make_automaton()
        yield automaton, text, letters


def _locate(table: pa.Table) -> pa.Table:
    """Ranges of words of a shard's later documents that stand in its earlier ones."""
    words = split_words(table["text"].combine_chunks(), VISIBLE)
    at, hashes = window_hashes(words, WINDOW_WORDS)
    document, ids = words.document, table["id"].to_numpy()
    earlier, later = table["is_earlier"].to_numpy(), table["is_later"].to_numpy()
    # Of the earlier documents' windows, those that recur here; equal ones once, for the document with the smallest id.
    held = np.flatnonzero(earlier[document[at]])
    held = held[np.lexsort((ids[document[at[held]]], hashes[held]))]
    held = held[np.append(True, hashes[held][1:] != hashes[held][:-1])] if len(held) else held
    again = np.sort(hashes[later[document[at]]])
    recurring = np.sort(held[_among(hashes[held], again)]) if len(again) else held[:0]
    starts = [np.zeros(0, np.int64)]
    for automaton, text, letters in _automata(words, at[recurring], ids[document[at[recurring]]]):
        for row in np.flatnonzero(later):
            first, end = words.first[row], words.first[row + 1]
            found = np.fromiter(chain.from_iterable(automaton.iter(text[letters * first:letters * end])), np.int64).reshape(-1, 2)
            ends = found[(found[:, 1] < ids[row]) & (found[:, 0] % letters == letters - 1), 0]
            starts.append(first + ends // letters - WINDOW_WORDS + 1)
    starts = np.sort(np.concatenate(starts))
    starts = starts[np.diff(starts, prepend=-1) > 0]
    # Windows that overlap or touch in one document make one range.
    opens = np.ones(len(starts), bool)
    opens[1:] = (np.diff(starts) > WINDOW_WORDS) | (document[starts[1:]] != document[starts[:-1]])
    opening = np.flatnonzero(opens)
    lasts = starts[np.append(opening[1:], len(starts)) - 1] + WINDOW_WORDS if len(starts) else starts
    rows = document[starts[opening]]
    return pa.table({"id": ids[rows], "text_hash": table["text_hash"].to_numpy()[rows],
                     "first": starts[opening] - words.first[rows], "end": lasts - words.first[rows]})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the ranges out of each text; the words left are joined by one blank."""
    for batch in slices(batches, "text", 1 << 20):
        words = split_words(batch.column("text"), VISIBLE, hashed=False)
        edges = np.zeros(len(words.starts) + 1, np.int64)
        ranges = batch.column("ranges")
        flat = ranges.flatten()
        rows = np.repeat(np.arange(len(ranges)), np.nan_to_num(ranges.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
        if len(flat):
            np.add.at(edges, words.first[rows] + flat.field("first").to_numpy(), 1)
            np.add.at(edges, words.first[rows] + flat.field("end").to_numpy(), -1)
        kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
        bounds = np.searchsorted(kept, words.first)
        blank = np.ones(len(kept), np.int64)
        blank[bounds[:-1][np.diff(bounds) > 0]] = 0
        sizes = words.ends[kept] - words.starts[kept] + blank
        ends = np.cumsum(sizes)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts[kept] - blank - ends + sizes, sizes)
        out = words.data[source]
        out[(ends - sizes)[blank > 0]] = 32
        offsets = np.concatenate([[0], ends])[bounds].astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(words.counts, pa.int64()), pa.array(words.counts - np.diff(bounds), pa.int64()),
            pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets), pa.py_buffer(out))],
            names=["id", "n_words", "n_removed", "text"])


def remove_repeated(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Returns ``id, n_words, n_removed, text``, one row per document.

    Words lie between white space.  A word goes if it is covered by a window of 13
    consecutive words that also starts in a document with a smaller id, as the
    documents were given.  ``text`` holds the remaining words, joined by one
    blank.  Null texts have no words.  Ids are integers; documents that share an
    id do not count as earlier than each other, and one without an id is neither
    cut nor a reason to cut others.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = with_package(documents).select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"),
                                          text.alias("text"))
    sizes = materialize(rows.select("id", F.octet_length("text").alias("size")), "repeated-phrases")
    size = sizes.agg(F.sum("size")).first()[0] or 0
    groups = int(size / WINDOW_BYTES / GROUP_WINDOWS) + 1
    links = materialize(
        rows.where("id IS NOT NULL").select("id", "text")
        .mapInArrow(_deal(groups), "group int, hashes binary, ids binary, earlier binary")
        .withColumn("groups", F.lit(groups))
        .groupBy("group").applyInArrow(_link, "group int, later binary, earlier binary")
        .groupBy("group").applyInArrow(_merge, "later long, earlier long"), "repeated-phrases")
    shards = links.select("earlier").distinct().count() // SHARD_DOCUMENTS + 1
    shard = F.pmod(F.xxhash64("earlier"), F.lit(shards)).alias("shard")
    visits = (links.select(F.col("earlier").alias("id"), shard, F.lit(True).alias("is_earlier"), F.lit(False).alias("is_later"))
              .unionByName(links.select(F.col("later").alias("id"), shard, F.lit(False).alias("is_earlier"),
                                        F.lit(True).alias("is_later")))
              .groupBy("id", "shard").agg(F.max("is_earlier").alias("is_earlier"), F.max("is_later").alias("is_later")))
    parts = (visits.where("is_later").join(sizes, "id").groupBy("shard")
             .agg(F.ceil((F.sum("size") + 1) / PART_BYTES).alias("parts")))
    own_part = F.pmod(F.xxhash64("id"), F.col("parts"))
    # An earlier document goes to every part of its shard, a later one to its own.
    visits = (visits.join(parts, "shard").withColumn("own", own_part)
              .withColumn("part", F.explode(F.when(F.col("is_earlier"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
                                            .otherwise(F.array("own"))))
              .groupBy("id").agg(F.collect_list(F.struct("shard", "part", "is_earlier", (F.col("is_later") & (F.col("part") == F.col("own")))
                                                         .alias("is_later"))).alias("visits")))
    # Both joins take the texts by id alone, so that Spark moves them there once for both.
    placed = rows.where("id IS NOT NULL")
    ranges = (placed.join(visits, "id").select("id", "text_hash", "text", F.inline("visits"))
              .groupBy("shard", "part").applyInArrow(_locate, "id long, text_hash long, first long, end long"))
    cuts = ranges.groupBy("id").agg(F.collect_set(F.struct("text_hash", "first", "end")).alias("ranges"))
    own = F.filter("ranges", lambda x: x["text_hash"] == F.col("text_hash")).alias("ranges")
    return (placed.join(cuts, "id", "left").select("id", "text", own)
            .unionByName(rows.where("id IS NULL").select("id", "text"), allowMissingColumns=True)
            .mapInArrow(_cut, "id long, n_words long, n_removed long, text string"))
