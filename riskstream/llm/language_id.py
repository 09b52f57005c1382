"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of n-grams per language are gathered over all labelled documents; the
matrix of log-probabilities (``FEATURES`` rows, one column per language) is
small and of fixed height, so it is broadcast and every text is scored where it
is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.llm.text_arrays import slices, text_bytes
from riskstream.llm.workers import schema_with_id, with_package

FEATURES = 1 << 16
SIZES = (1, 2, 3)
UNDETERMINED = "und"
# Text scored at a time: each character makes several n-grams.
SLICE_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point below 65536: its lower-case letter, or 32 where it is no letter."""
    return np.array([ord(low) if (c := chr(i)).isalpha() and len(low := c.lower()) == 1 else i if c.isalpha() else 32
                     for i in range(1 << 16)], np.uint32)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, where those of each text start, and its number of letters."""
    pad = max(SIZES) - 1
    data, offsets = text_bytes(pc.binary_join_element_wise(texts.fill_null(""), pa.scalar("", texts.type), " " * pad))
    continues = np.concatenate([[0], np.cumsum((data & 0xC0) == 0x80)])
    offsets = offsets - continues[offsets]
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), "<u4")
    letters = _letters()[np.minimum(codes, 65535)]
    for code in np.unique(codes[codes > 65535]):
        letters[codes == code] = code if chr(code).isalpha() else 32
    is_letter = letters != 32
    counts = np.diff(np.concatenate([[0], np.cumsum(is_letter)])[offsets])
    # One blank stands for any run of other characters; the blanks added at the end keep texts apart.
    keep, last = is_letter.copy(), np.zeros(len(codes), bool)
    keep[1:] |= is_letter[:-1]
    for back in range(1, pad + 1):
        last[offsets[1:] - back] = True
    keep |= last
    letters, counted = letters[keep], ~last[keep]
    n = max(len(letters) - pad, 0)
    grams = np.zeros((len(letters), len(SIZES)), np.uint16)
    total = np.zeros(n, np.uint32)
    column = 0
    for size in range(1, max(SIZES) + 1):
        total = (total ^ letters[size - 1:size - 1 + n]) * np.uint32(0x9E3779B1)
        total ^= total >> np.uint32(15)
        if size in SIZES:
            grams[:n, column] = total & np.uint32(FEATURES - 1)
            column += 1
    starts = np.concatenate([[0], np.cumsum(keep & ~last)])[offsets]
    return grams[counted].reshape(-1), starts * len(SIZES), counts


@dataclass
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # languages by features
    log_prior: np.ndarray


def train_language_model(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                         smoothing: float = 0.5) -> LanguageModel:
    """Count the n-grams of every labelled text; rows without a label or text are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in slices(batches, "text", SLICE_BYTES):
            grams, starts, _ = _features(batch.column("text"))
            languages = batch.column("lang").dictionary_encode()
            names, index = languages.dictionary.to_pylist(), languages.indices.to_numpy().astype(np.int64)
            own = np.bincount(np.repeat(index * FEATURES, np.diff(starts)) + grams, minlength=FEATURES * len(names))
            for name, counted, rows in zip(names, own.reshape(-1, FEATURES), np.bincount(index, minlength=len(names))):
                sums[name] = sums.get(name, 0) + counted
                texts[name] = texts.get(name, 0) + int(rows)
        for name, own in sums.items():
            at = np.flatnonzero(own)
            # Feature -1 counts the texts.
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (len(at) + 1), pa.string()), pa.array(np.append(at, -1), pa.int32()),
                 pa.array(np.append(own[at], texts[name]), pa.int64())], names=["lang", "feature", "n"])

    # At most FEATURES + 1 rows per language reach the driver.
    counts = (with_package(labelled).select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang"))
              .where("text IS NOT NULL AND lang IS NOT NULL")
              .mapInArrow(count, "lang string, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    column = counts["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(dtype=np.int64)
    matrix = np.zeros((FEATURES + 1, len(languages)))
    matrix[counts["feature"].to_numpy(dtype=np.int64), column] = counts["n"]
    texts, grams = matrix[-1], matrix[:-1] + smoothing
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).T.astype(np.float32).copy(),
                         np.log(texts / max(texts.sum(), 1)))


def _scores(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Column number of the likeliest language of each text (-1: none) and its posterior probability."""
    grams, starts, letters = _features(texts)
    likelihood = np.tile(model.log_prior, (len(texts), 1))
    filled = np.flatnonzero(letters > 0)
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    if not len(filled) or not model.languages:
        return best, score
    for column in range(len(model.languages)):
        seen = model.log_probability[column][grams]
        likelihood[filled, column] += np.add.reduceat(seen, starts[filled], dtype=np.float64)
    likelihood = likelihood[filled]
    best[filled] = likelihood.argmax(axis=1)
    score[filled] = 1 / np.exp(likelihood - likelihood.max(axis=1, keepdims=True)).sum(axis=1)
    return best, score


def identify_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Returns ``id, lang_pred, score``, one row per document.

    The score is the posterior probability of the predicted language.  Texts that
    are null or have no letter are ``und`` with score 0, and so is every text when
    the model has seen no labelled document.  Ties go to the first language in
    alphabetical order.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNDETERMINED], pa.string())
        for batch in slices(batches, "text", SLICE_BYTES):
            best, score = _scores(model, batch.column("text"))
            best[best < 0] = len(names) - 1
            yield pa.RecordBatch.from_arrays([batch.column("id"), names.take(pa.array(best)), pa.array(score)],
                                             names=["id", "lang_pred", "score"])

    return (with_package(documents).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(predict, schema_with_id(documents, id_column, "lang_pred string, score double")))


def keep_identified(documents: DataFrame, model: LanguageModel, text_column: str = "text",
                    languages: list[str] | None = None, least_score: float = 0.5) -> DataFrame:
    """The documents, unchanged, whose text is in one of ``languages`` (default: any the model knows).

    Null texts and texts without letters go, and so do texts whose best language
    has a posterior probability under ``least_score``.  A model that has seen no
    labelled document cannot judge: then every text with a letter stays.
    """
    wanted = np.array([languages is None or name in languages for name in model.languages] + [False])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column, SLICE_BYTES):
            if model.languages:
                best, score = _scores(model, batch.column(text_column))
                kept = wanted[best] & (score >= least_score)
            else:
                kept = _features(batch.column(text_column))[2] > 0
            yield batch.filter(pa.array(kept))

    return with_package(documents).mapInArrow(keep, documents.schema)
