"""Find benchmark passages in training documents with a positional inverted index.

The index is a stored table.  Each row covers a segment of the corpus and holds the
postings of its terms: for every distinct word the ascending positions at which it
stands.  A phrase is found by intersecting the postings of its terms, each shifted by
the term's offset, starting from the rarest, so most phrases end after one or
two short lists.  New test items are answered from the index alone, without the texts.
Segments are searched where they are stored, and nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from riskstream.llm.text_arrays import ALPHANUMERIC, Words, slices, split_words
from riskstream.llm.workers import with_package
from riskstream.session import materialize

WINDOW_WORDS = 13
# Text covered by one row of the index, unless a single document is longer.
SEGMENT_BYTES = 1 << 20
# Words of the test set that one pass over the documents looks for; a larger set takes more passes.
BLOCK_WORDS = 2_000_000
# A proximity match: rare terms of an item, so many of them, within so many words of the first.
NEAR_TERMS, NEAR_WORDS = 4, 26


@dataclass
class Postings:
    """Word positions ordered by term: ``starts[t]`` is where the list of term ``t`` begins; document ``d`` has ``first[d]:first[d + 1]``."""

    positions: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @property
    def document(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


class TestPhrases:
    """The phrases of one block of test items, as rows of term numbers."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
        self.terms, terms = np.unique(words.hashes, return_inverse=True)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[(self.terms >> np.uint64(44)).astype(np.int64)] = True
        self.item_ids, self.item_terms = [], []
        self.near_items, self.near_terms = np.zeros(0, np.int64), np.zeros((0, NEAR_TERMS), np.int32)
        phrases: dict[bytes, set[int]] = defaultdict(set)
        for item, (name, _) in enumerate(items):
            own = terms[words.first[item]:words.first[item + 1]].astype(np.int32)
            self.item_ids.append(name)
            self.item_terms.append(own)
            for at in range(max(1, len(own) - window + 1) if len(own) else 0):
                phrases[own[at:at + window].tobytes()].add(item)
        by_size = defaultdict(list)
        for key, owners in phrases.items():
            by_size[len(key) // 4].append((np.frombuffer(key, np.int32), sorted(owners)))
        self.groups = [(np.stack([p for p, _ in group]), [o for _, o in group]) for group in by_size.values()]

    def postings(self, words: Words) -> Postings:
        """The postings of the test set's terms in texts that are not indexed."""
        at = np.flatnonzero(self.filter[(words.hashes >> np.uint64(44)).astype(np.int64)])
        term = np.searchsorted(self.terms, words.hashes[at])
        term[term == len(self.terms)] = 0
        known = self.terms[term] == words.hashes[at] if len(self.terms) else np.zeros(0, bool)
        at, term = at[known], term[known]
        starts = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(self.terms)))])
        return Postings(at[np.argsort(term, kind="stable")], starts, words.first)

    def stored_postings(self, terms: np.ndarray, postings: Postings) -> Postings:
        """The postings of the test set's terms out of those of a segment, whose ``terms`` ascend."""
        place = np.minimum(np.searchsorted(terms, self.terms), max(len(terms) - 1, 0))
        known = terms[place] == self.terms if len(terms) else np.zeros(len(self.terms), bool)
        sizes = np.where(known, np.diff(postings.starts)[place], 0) if len(terms) else np.zeros(len(self.terms), np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        begins = postings.starts[place] if len(terms) else place
        at = np.arange(starts[-1]) + np.repeat(begins - starts[:-1], sizes)
        return Postings(postings.positions[at], starts, postings.first)

    def find(self, postings: Postings) -> Iterator[tuple[np.ndarray, int, list[int]]]:
        """Each phrase that occurs: its start positions, its length and its items."""
        positions, starts = postings.positions, postings.starts
        lengths, document = np.diff(starts), postings.document
        for phrases, owners in self.groups:
            size = phrases.shape[1]
            for row in np.flatnonzero((lengths[phrases] > 0).all(axis=1)):
                found = None
                for offset in np.argsort(lengths[phrases[row]], kind="stable"):
                    term = phrases[row, offset]
                    listed = positions[starts[term]:starts[term + 1]] - offset
                    found = listed if found is None else found[_among(found, listed)]
                    if not len(found):
                        break
                found = found[found >= 0]
                found = found[document[found] == document[found + size - 1]]
                if len(found):
                    yield found, size, owners[row]

    def choose_near_terms(self, counts: np.ndarray) -> None:
        """Choose the terms by which ``near`` finds each item, given how often each term occurs in the corpus.

        These are the rarest term that the corpus holds and the next rarest beside it
        in the item, so a copy of the item always has them close together.  An item
        of which the corpus holds too few terms side by side cannot be found.
        """
        chosen = {}
        for item, own in enumerate(self.item_terms):
            at = np.flatnonzero(counts[own])
            for middle in at[np.lexsort((own[at], counts[own[at]]))]:
                beside = np.unique(own[max(0, middle - NEAR_WORDS):middle + NEAR_WORDS + 1])
                others = beside[(counts[beside] > 0) & (beside != own[middle])]
                wanted = min(NEAR_TERMS, len(beside)) - 1
                if len(others) >= wanted:
                    rarest = others[np.argsort(counts[others], kind="stable")][:wanted]
                    chosen[item] = [own[middle], *rarest, *[own[middle]] * (NEAR_TERMS - 1 - wanted)]
                    break
        self.near_items = np.array(list(chosen), np.int64)
        self.near_terms = np.array(list(chosen.values()), np.int32).reshape(-1, NEAR_TERMS)

    def near(self, postings: Postings) -> Iterator[tuple[int, np.ndarray]]:
        """Items whose chosen terms stand close to the first of them, in any order, and the documents."""
        positions, starts = postings.positions, postings.starts
        lengths, document = np.diff(starts), postings.document
        for row in np.flatnonzero((lengths[self.near_terms] > 0).all(axis=1)):
            first, *others = self.near_terms[row]
            found = positions[starts[first]:starts[first + 1]]
            for term in others:
                listed = positions[starts[term]:starts[term + 1]]
                low = np.maximum(found - NEAR_WORDS, postings.first[document[found]])
                high = np.minimum(found + NEAR_WORDS, postings.first[document[found] + 1] - 1)
                found = found[np.searchsorted(listed, low) < np.searchsorted(listed, high, side="right")]
            if len(found):
                yield self.near_items[row], np.unique(document[found])


def _among(values: np.ndarray, listed: np.ndarray) -> np.ndarray:
    at = np.searchsorted(listed, values)
    at[at == len(listed)] = 0
    return listed[at] == values


def _blocks(items: DataFrame, id_column: str, text_column: str, window: int) -> Iterator[TestPhrases]:
    held, size = [], 0
    for name, text in items.select(id_column, text_column).toLocalIterator():
        if text:
            held.append(("" if name is None else str(name), text))
            size += text.count(" ") + 1
        if size >= BLOCK_WORDS:
            yield TestPhrases(held, window)
            held, size = [], 0
    yield TestPhrases(held, window)


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The positional index of all texts, one row per segment; store it to search it more than once.

    ``ids`` are those of the segment's documents and ``first`` the borders of their words;
    ``terms`` are 64-bit hashes of the distinct words.  The lists are packed as little-endian numbers.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, "text", SEGMENT_BYTES)):
            words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
            positions = np.argsort(words.hashes, kind="stable")
            terms, starts = np.unique(words.hashes[positions], return_index=True)
            packed = [words.first.astype("<i8"), terms.astype("<u8"), np.append(starts, len(positions)).astype("<i8"), positions.astype("<u4")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([(TaskContext.get().partitionId() << 33) + number], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id")),
                 *(pa.array([x.tobytes()], pa.binary()) for x in packed)],
                names=["segment", "ids", "first", "terms", "starts", "positions"])

    schema = StructType([StructField("segment", LongType()), StructField("ids", ArrayType(documents.schema[id_column].dataType)),
                         *(StructField(x, BinaryType()) for x in ("first", "terms", "starts", "positions"))])
    return (with_package(documents).select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
            .mapInArrow(index, schema))


def _term_counts(index: DataFrame, phrases: TestPhrases) -> np.ndarray:
    """How often each term of the test set occurs in all texts; one row per term found reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(phrases.terms), np.int64)
        for batch in batches:
            for terms, starts in zip(batch.column("terms"), batch.column("starts")):
                terms, sizes = np.frombuffer(terms.as_py(), "<u8"), np.diff(np.frombuffer(starts.as_py(), "<i8"))
                _, own, theirs = np.intersect1d(phrases.terms, terms, assume_unique=True, return_indices=True)
                total[own] += sizes[theirs]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "n"])

    counts = np.zeros(len(phrases.terms), np.int64)
    if len(counts):
        found = (with_package(index).select("terms", "starts").mapInArrow(count, "term long, n long")
                 .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
        counts[found["term"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


SPANS = "array<struct<first: int, last: int>>"
REPORT = f"n_words long, hits {SPANS}, items array<string>, near_items array<string>"


def search_index(index: DataFrame, items: DataFrame, item_id_column: str = "item_id", item_text_column: str = "text",
                 window: int = WINDOW_WORDS, near: bool = True) -> DataFrame:
    """Benchmark passages in each indexed document: ``id, n_words, hits, items, near_items``, as ``find_contamination``.

    The test set is read in blocks of bounded size.  Each block is one pass over the
    index, and its findings are stored before the next, so no task holds more than one.
    """
    id_type = index.schema["ids"].dataType.elementType
    schema = StructType([StructField("segment", LongType()), StructField("row", IntegerType()), StructField("id", id_type),
                         *StructType.fromDDL(REPORT)])
    found = []
    for phrases in _blocks(items, item_id_column, item_text_column, window):
        if found:
            found[-1] = materialize(found[-1], "contamination")
        if near:
            phrases.choose_near_terms(_term_counts(index, phrases))
        found.append(with_package(index).mapInArrow(_searcher(phrases), schema))
    if len(found) == 1:
        return found[0].drop("segment", "row")
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)

    def joined(ranges: Column) -> Column:
        # Ranges come by their first word; one that touches the last range of those before makes it longer.
        none = F.struct(F.array().cast(SPANS).alias("done"), F.lit(None).cast("struct<first: int, last: int>").alias("open"))
        state = F.aggregate(F.array_sort(ranges), none, lambda x, span: F.when(
            x["open"].isNotNull() & (span["first"] <= x["open"]["last"] + 1),
            F.struct(x["done"].alias("done"), F.struct(x["open"]["first"].alias("first"),
                                                       F.greatest(x["open"]["last"], span["last"]).alias("last")).alias("open")))
            .otherwise(F.struct(F.when(x["open"].isNull(), x["done"]).otherwise(F.array_append(x["done"], x["open"])).alias("done"),
                                span.alias("open"))))
        return F.when(state["open"].isNull(), state["done"]).otherwise(F.array_append(state["done"], state["open"]))

    return rows.groupBy("segment", "row").agg(
        F.first("id").alias("id"), F.first("n_words").alias("n_words"), joined(F.flatten(F.collect_list("hits"))).alias("hits"),
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(x)))).alias(x) for x in ("items", "near_items"))).drop("segment", "row")


def find_contamination(documents: DataFrame, items: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text", item_id_column: str = "item_id",
                       item_text_column: str = "text", window: int = WINDOW_WORDS, near: bool = True) -> DataFrame:
    """Benchmark passages in each document; one output row per input row.

    Words are runs of letters and digits of the text in lower case (A to Z).  A
    passage is ``window`` consecutive words of an item, or a whole shorter item.
    Returns the document's ``id`` with ``n_words``, ``hits`` (the word
    ranges covered by passages, merged), ``items`` (ids of the items with a
    passage in the document) and ``near_items`` (ids of items of which rare terms
    stand close together; these terms are chosen by their counts in all documents;
    empty without ``near``).  Null and empty texts have no words; items without
    words are ignored; repeated items are reported once.
    """
    index = materialize(build_index(documents, id_column, text_column), "contamination")
    return search_index(index, items, item_id_column, item_text_column, window, near)


def drop_contaminated(documents: DataFrame, items: DataFrame, text_column: str = "text", least_share: float = 0.05,
                      item_id_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """The documents, unchanged, without those of whose words ``least_share`` or more lie in benchmark passages."""
    # The texts are at hand, so each slice is searched by itself and no index is stored.
    marked = documents.select(F.struct(*(F.col(f"`{x}`") for x in documents.columns)).alias("row"),
                              F.col(f"`{text_column}`").alias("text"), F.lit(0).cast("long").alias("n_words"),
                              F.array().cast(SPANS).alias("hits"))
    for phrases in _blocks(items, item_id_column, item_text_column, window):
        marked = with_package(marked).mapInArrow(_marker(phrases), marked.schema)
    return marked.where(~is_contaminated(F.col("hits"), F.col("n_words"), least_share)).select("row.*")


def hit_words(hits: Column) -> Column:
    """Number of words in the ranges of ``hits``."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)


def is_contaminated(hits: Column, n_words: Column, least_share: float = 0.05) -> Column:
    return (F.size(hits) > 0) & (hit_words(hits) * round(1 / least_share) >= n_words)


def _spans(edges: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """Per document, the ranges of words at which the running sum of ``edges`` is positive."""
    at = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    document = np.searchsorted(first, at, side="right") - 1
    # A range also ends where the document does.
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (np.diff(document) > 0)
    firsts = at[new]
    lasts = at[np.append(np.flatnonzero(new)[1:], len(at)) - 1] if len(at) else at
    rows = document[new]
    spans = pa.StructArray.from_arrays([pa.array(firsts - first[rows], pa.int32()), pa.array(lasts - first[rows], pa.int32())],
                                       names=["first", "last"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(len(first))), pa.int32()), spans)


def _searcher(phrases: TestPhrases):
    """Search the segments of an index for one block of test items."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                first, terms, starts, positions = (
                    np.frombuffer(batch.column(name)[at].as_py(), kind)
                    for name, kind in (("first", "<i8"), ("terms", "<u8"), ("starts", "<i8"), ("positions", "<u4")))
                postings = phrases.stored_postings(terms, Postings(positions.astype(np.int64), starts, first))
                document, count = postings.document, len(first) - 1
                edges = np.zeros(int(first[-1]) + 1, np.int64)
                items, near = [set() for _ in range(count)], [set() for _ in range(count)]
                for found, size, owners in phrases.find(postings):
                    np.add.at(edges, found, 1)
                    np.add.at(edges, found + size, -1)
                    for row in np.unique(document[found]):
                        items[row].update(phrases.item_ids[x] for x in owners)
                for item, rows in phrases.near(postings):
                    for row in rows:
                        near[row].add(phrases.item_ids[item])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(count, batch.column("segment")[at].as_py())), pa.array(np.arange(count), pa.int32()),
                    batch.column("ids")[at].values, pa.array(np.diff(first)), _spans(edges, first),
                    *(pa.array([sorted(x) for x in found], pa.list_(pa.string())) for found in (items, near))],
                    names=["segment", "row", "id", "n_words", "hits", "items", "near_items"])

    return search


def _marker(phrases: TestPhrases):
    """Add the words that one block of test items hits to those marked before."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            hits = batch.column("hits")
            rows = words.first[np.repeat(np.arange(len(hits)), hits.value_lengths().to_numpy(zero_copy_only=False))]
            np.add.at(edges, rows + hits.flatten().field("first").to_numpy(), 1)
            np.add.at(edges, rows + hits.flatten().field("last").to_numpy() + 1, -1)
            for found, size, _ in phrases.find(phrases.postings(words)):
                np.add.at(edges, found, 1)
                np.add.at(edges, found + size, -1)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), pa.array(words.counts, pa.int64()),
                                              _spans(edges, words.first)], names=["row", "text", "n_words", "hits"])

    return mark
