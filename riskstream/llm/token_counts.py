"""Token counts by a two-tier lookup of pieces.

The lengths of frequent pieces are put into a compact sorted table (12 bytes per
piece) that every worker receives; pieces outside it are encoded once per worker
and remembered there.  Each text is counted where it is read: no piece crosses a
shuffle.  The table only saves work.  It is filled from a bounded sample of the
corpus, and counts are the same whatever it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.llm.pieces import read_tokenizer, set_apart, spaced_pieces, worker_encoder
from riskstream.llm.text_arrays import slices
from riskstream.llm.workers import schema_with_id, with_package

TABLE_PIECES = 50_000
# Texts that the table of frequent pieces is filled from, and how much is looked at of each.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 4000, 10_000


def length_table(documents: DataFrame, tokenizer: str, text_column: str = "text",
                 pieces: int = TABLE_PIECES) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and token counts of the pieces that are most frequent in a sample of the corpus."""
    share = min(1.0, 1.2 * SAMPLE_TEXTS / max(documents.count(), 1))
    texts = (documents.sample(share, seed=4).select(F.left(text_column, F.lit(SAMPLE_CHARACTERS)).alias("text"))
             .limit(SAMPLE_TEXTS).toArrow()["text"].combine_chunks())
    keys, counts, spelled = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
    for words, starts, ends, _, hashes in spaced_pieces(set_apart(texts)[0]):
        distinct, at, times = np.unique(hashes, return_index=True, return_counts=True)
        keys.append(distinct)
        counts.append(times)
        spelled += [words.data[a:b].tobytes().decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    chosen = np.argsort(-counts, kind="stable")[:pieces]
    sizes = [len(x) for x in worker_encoder(tokenizer).encode([spelled[i] for i in chosen])]
    # A piece can be found among several kinds.
    keys, first = np.unique(keys[chosen], return_index=True)
    return keys, np.array(sizes, np.int32)[first]


def count_tokens(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 512, table_pieces: int = TABLE_PIECES) -> DataFrame:
    """Returns ``id, n_bytes, n_tokens, over_limit``, one row per document.

    Counts are those of the tokenizers library for the whole text, without begin
    or end tokens.  A null text counts as empty.  ``tokenizer_file`` is a
    byte-level BPE file with the usual split pattern.
    """
    tokenizer = read_tokenizer(tokenizer_file, "byte")
    keys, lengths = length_table(documents, tokenizer, text_column, table_pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for batch in slices(batches, "text"):
            texts, whole = set_apart(batch.column("text"))
            total = np.zeros(len(texts), np.int64)
            for words, starts, ends, document, hashes in spaced_pieces(texts):
                distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
                size = np.zeros(len(distinct), np.int64)
                if len(keys):
                    slot = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
                    size = np.where(keys[slot] == distinct, lengths[slot], 0).astype(np.int64)
                missed = np.flatnonzero(size == 0)
                size[missed] = encoder.pieces(distinct[missed], words.data, starts[at[missed]], ends[at[missed]])[1]
                total += np.bincount(document, weights=size[back], minlength=len(texts)).astype(np.int64)
            for row in whole:
                total[row] = len(encoder.encode([batch.column("text")[row].as_py()])[0])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(total)],
                                             names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    return (with_package(documents).select(F.col(id_column).alias("id"), text.alias("text"),
                             F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(count, schema_with_id(documents, id_column, "n_bytes long, n_tokens long"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
