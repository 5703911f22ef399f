"""Language identification with string kernels.

Texts are compared by the byte n-grams that they have in common (blended
spectrum, presence only).  A Nyström approximation over some landmark texts
turns the kernel into features, one-versus-rest kernel ridge regression gives
one weight vector per language, and documents are scored by two matrix
products per batch.  A document is scored as the mean over all its pieces, so
long texts do not saturate the n-gram sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowvigil.llm.storage import map_batches
from flowvigil.llm.words import text_chunks

ORDERS = (2, 3, 4)
BINS = 1 << 12
PIECE_BYTES = 4096
TEXTS_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 32
RIDGE = 1e-2
UNDETERMINED = "und"

# letters count in lower case, all other ASCII characters as one separator
_FOLD = np.zeros(256, np.uint32)
_FOLD[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[128:] = np.arange(128, 256)


class LanguageModel(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def _presence(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per piece: which n-gram bins occur, scaled to length one."""
    out = np.zeros((len(bounds) - 1, len(ORDERS) * BINS), np.float32)
    codes = _FOLD[data]
    piece = np.repeat(np.arange(len(bounds) - 1) * out.shape[1], np.diff(bounds))
    flat = out.reshape(-1)
    for k, order in enumerate(ORDERS):
        n = len(codes) - order + 1
        if n <= 0:
            continue
        gram = np.zeros(n, np.uint32)
        for j in range(order):
            gram = gram * np.uint32(0x01000193) + codes[j : j + n]
        cell = (gram * np.uint32(0x9E3779B1)) >> np.uint32(20)
        inside = piece[:n] == piece[order - 1 :]
        flat[piece[:n][inside] + k * BINS + cell[inside]] = 1
    norm = np.sqrt(out.sum(axis=1, keepdims=True))
    return out / np.maximum(norm, 1)


def _pieces(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of equal pieces of every row, and the number of pieces of each row."""
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // PIECE_BYTES), 1)
    row = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[row] + nth * sizes[row] // counts[row]
    return np.append(starts, offsets[-1]), counts


def fit_language_model(
    labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Fit on ``text, lang`` and a unique ``doc_id`` that only decides the sample.

    About ``texts_per_language`` texts are drawn for each language, and one
    piece of each.  Rows with null text, null language or no text are left out.
    """
    usable = labelled.where("lang is not null and length(trim(text)) > 0")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, len(ORDERS) * BINS), np.float32), np.zeros((0, 0)))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, texts_per_language / n)))
    start = F.pmod(
        F.xxhash64("doc_id", F.lit("piece")), F.greatest(F.length("text") - PIECE_BYTES, F.lit(1))
    )
    rows = (
        usable.where(draw < share[F.col("lang")])
        .select("lang", F.col("text").substr(start.cast("int") + 1, F.lit(PIECE_BYTES)).alias("text"), draw.alias("u"))
        .collect()
    )
    rows.sort(key=lambda r: (r["lang"], r["u"], r["text"]))
    languages = sorted({r["lang"] for r in rows})
    encoded = [r["text"].encode() for r in rows]
    bounds = np.cumsum([0, *map(len, encoded)])
    grams = _presence(np.frombuffer(b"".join(encoded), np.uint8), bounds)
    of = np.array([languages.index(r["lang"]) for r in rows])
    chosen = np.concatenate([np.flatnonzero(of == k)[:LANDMARKS_PER_LANGUAGE] for k in range(len(languages))])
    landmarks = grams[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    features = (grams @ landmarks.T).astype(float) @ root
    target = np.where(of[:, None] == np.arange(len(languages)), 1.0, -1.0)
    size = np.bincount(of, minlength=len(languages))[of][:, None]
    balanced = features / size * len(rows) / len(languages)
    ridge = np.linalg.solve(
        balanced.T @ features + RIDGE * len(rows) * np.eye(len(chosen)), balanced.T @ target
    )
    return LanguageModel(languages, landmarks, root @ ridge)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: ``doc_id, lang_pred, score``.

    Texts that are null or have no letter, and all texts when the model has seen
    no language, get ``und`` with score 0.  ``score`` runs from 0 to 1; equal
    scores go to the first language by name.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, landmarks, weights = shared.value
        for batch in batches:
            texts = batch.column(1)
            for chunk in text_chunks(texts):
                n = len(chunk.offsets) - 1
                bounds, counts = _pieces(chunk.offsets)
                named, score = [UNDETERMINED] * n, np.zeros(n)
                if languages:
                    total = np.zeros((n, len(languages)))
                    row = np.repeat(np.arange(n), counts)
                    for a in range(0, len(row), 256):
                        part = bounds[a : a + 257]
                        grams = _presence(chunk.data[part[0] : part[-1]], part - part[0])
                        np.add.at(total, row[a : a + 256], grams @ landmarks.T @ weights)
                    total /= counts[:, None]
                    best = total.argmax(axis=1)
                    letters = np.add.reduceat(
                        np.append((_FOLD[chunk.data] > 0) & (chunk.data < 128), False).astype(np.int64),
                        chunk.offsets[:-1],
                    ) * (np.diff(chunk.offsets) > 0)
                    for k in range(n):
                        text = None if letters[k] else texts[chunk.first_row + k].as_py()
                        if letters[k] or text and any(map(str.isalpha, text)):
                            named[k] = languages[best[k]]
                            score[k] = min(max((total[k, best[k]] + 1) / 2, 0), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first_row, n), pa.array(named), pa.array(score)],
                    names=["doc_id", "lang_pred", "score"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").transform(
        map_batches, predict, "doc_id long, lang_pred string, score double"
    )


def held_out(doc_id: Column) -> Column:
    """A repeatable third of the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
