"""Removal of passages that an earlier document already holds.

A passage is thirteen words in a row.  Each such window is filed under its
anchor, the smallest hash of six words inside it, and neighbouring windows with
one anchor form a stretch.  Equal windows have equal anchors, so only stretches
whose anchor stands in several documents can repeat.  Their distinct texts are
dealt to shards by anchor.  Every shard gets a compressed full-text index, and
its texts are streamed against it: where the matching statistics reach the
window's length, the smallest document among the occurrences is reported.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowvigil.llm.fm_index import WordIndex
from flowvigil.llm.storage import map_batches, stored
from flowvigil.llm.words import (
    ASCII_SPACES,
    covered,
    find_words,
    hash_words,
    run_hashes,
    splitter,
    text_chunks,
    window_hashes,
    window_starts,
)

WINDOW = 13
ANCHOR = 6
SHARD_WORDS = 400_000
# an anchor with more stretches than this is split up by single windows
COMMON = 2_000
_SPLIT = splitter(ASCII_SPACES, lower=False)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    out, step = values, 1
    while 2 * step <= width:
        out, step = np.minimum(out[:-step], out[step:]), 2 * step
    rest = width - step
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column(1)):
            words = find_words(chunk, _SPLIT)
            first = window_starts(words.rows, WINDOW)
            if not len(first):
                continue
            hashes = hash_words(chunk, words, _SPLIT)
            anchor = _least(window_hashes(hashes, ANCHOR), WINDOW - ANCHOR + 1)[first]
            row = np.searchsorted(words.rows, first, "right") - 1
            begins = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
            a = np.flatnonzero(begins)
            b = np.append(a[1:], len(first))
            start, end = first[a], first[b - 1] + WINDOW
            ids = batch.column(0).slice(chunk.first_row)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor[a].view(np.int64)),
                    pa.array(run_hashes(hashes, start, end).view(np.int64)),
                    ids.take(pa.array(row[a])),
                    pa.array(start - words.rows[row[a]], pa.int32()),
                    pa.array(end - start, pa.int32()),
                ],
                names=["anchor", "content", "doc_id", "start", "length"],
            )


_STRETCH = "anchor long, content long, doc_id long, start int, length int"
_PIECE = "anchor long, content long, doc_id long, at int, key long, text string"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the wanted stretches of each document; those with common anchors by windows."""
    schema = pa.schema(
        {
            "anchor": pa.int64(), "content": pa.int64(), "doc_id": pa.int64(),
            "at": pa.int32(), "key": pa.int64(), "text": pa.string(),
        }
    )
    for batch in batches:
        rows = []
        for doc_id, text, wanted in zip(*(c for c in batch.columns), strict=True):
            words = text.as_py().encode().split()
            for s in wanted.as_py():
                own = words[s["start"] : s["start"] + s["length"]]
                if not s["common"]:
                    rows.append((s["anchor"], s["content"], doc_id.as_py(), 0, s["anchor"], b" ".join(own).decode()))
                    continue
                for k in range(len(own) - WINDOW + 1):
                    part = b" ".join(own[k : k + WINDOW])
                    key = int.from_bytes(hashlib.blake2b(part, digest_size=8).digest(), "little", signed=True)
                    rows.append((s["anchor"], s["content"], doc_id.as_py(), k, key, part.decode()))
        if rows:
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
            )


def _first_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each window of each text, the smallest document that holds it in this shard.

    Rows come sorted by key; a shard ends only between keys.
    """
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
        done = 0
        lengths = np.cumsum(np.append(0, batch.column(3).to_numpy()))
        last = waiting[-1].column(0)[-1].as_py() if waiting else None
        for cut in cuts:
            if size + lengths[cut] - lengths[done] >= SHARD_WORDS and (cut > done or keys[cut] != last):
                yield _search_shard([*waiting, batch.slice(done, cut - done)])
                waiting, size, done = [], 0, cut
        if done < batch.num_rows:
            waiting.append(batch.slice(done))
            size += int(lengths[-1] - lengths[done])
    if waiting:
        yield _search_shard(waiting)


def _search_shard(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    parts, counts = [], []
    for chunk in text_chunks(table["text"]):
        words = find_words(chunk, _SPLIT)
        parts.append(hash_words(chunk, words, _SPLIT))
        counts.append(np.diff(words.rows))
    words, counts = np.concatenate(parts), np.concatenate(counts)
    rows = np.append(0, np.cumsum(counts))
    index = WordIndex(words, rows[1:], WINDOW)
    sequence = np.repeat(np.arange(len(counts)), counts + 1)  # with each text's separator
    holders = np.append(table["doc_id"].to_numpy()[sequence[index.suffixes]], np.iinfo(np.int64).max)
    ends = window_starts(rows, WINDOW) + WINDOW
    length, low, high = index.matches(words, ends, WINDOW)
    assert (length == WINDOW).all()  # every text is in the index
    low, group = np.unique(low, return_inverse=True)
    upto = np.zeros(len(low), np.int64)
    upto[group] = high
    least = np.minimum.reduceat(holders, np.column_stack([low, upto]).ravel())[::2][group]
    offsets = np.append(0, np.cumsum(counts - WINDOW + 1))
    return pa.RecordBatch.from_arrays(
        [
            table["key"].combine_chunks(),
            table["piece"].combine_chunks(),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(least)),
        ],
        names=["key", "piece", "holders"],
    )


def repeated_windows(documents: DataFrame) -> DataFrame:
    """Where documents repeat earlier ones: ``doc_id, starts``.

    ``starts`` are the first words of the windows of thirteen words that also
    stand in a document with a smaller ``doc_id``.  Documents without any are
    left out.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    stretches = documents.transform(map_batches, _stretches, _STRETCH).repartition("anchor")
    # reading all columns here, too, lets Spark make and shuffle the stretches only once
    rest = ["content", "start", "length"]
    anchors = (
        stretches.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("a"),
            F.max("doc_id").alias("b"),
            F.count("*").alias("n"),
            *(F.max(c).alias(c) for c in rest),
        )
        .where("a < b")
        .dropna(subset=rest)
        .select("anchor", (F.col("n") > COMMON).alias("common"))
    )
    shared = stored(stretches.join(anchors.hint("shuffle_hash"), "anchor"), "stretches", shuffled_much=True)
    wanted = (
        shared.groupBy("anchor", "content", "common")
        .agg(F.min(F.struct("doc_id", "start", "length")).alias("s"))
        .groupBy("s.doc_id")
        .agg(F.collect_list(F.struct("anchor", "content", "common", "s.start", "s.length")).alias("wanted"))
    )
    pieces = stored(
        documents.join(wanted.hint("shuffle_hash"), "doc_id").transform(map_batches, _cut, _PIECE),
        "stretch-texts",
        shuffled_much=True,
    ).withColumn("piece", F.xxhash64("text"))
    found = (
        pieces.groupBy("key", "piece")
        .agg(F.min("doc_id").alias("doc_id"), F.min("text").alias("text"))
        .select("key", "piece", "doc_id", (F.length("text") - F.length(F.replace("text", F.lit(" "))) + 1).alias("n"), "text")
        .repartition("key")
        .sortWithinPartitions("key")
        .transform(map_batches, _first_holders, "key long, piece long, holders array<long>")
    )
    holders = pieces.select("anchor", "content", "at", "key", "piece").join(found, ["key", "piece"])
    repeated = F.filter(
        F.transform("holders", lambda h, k: F.when(h < F.col("doc_id"), F.col("start") + F.col("at") + k)),
        lambda x: x.isNotNull(),
    )
    return (
        shared.join(holders, ["anchor", "content"])
        .select("doc_id", repeated.alias("starts"))
        .where(F.size("starts") > 0)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("starts")).alias("starts"))
    )


def _free_name(documents: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column is called so."""
    taken = {c.lower() for c in documents.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _with_starts(documents: DataFrame, name: str) -> DataFrame:
    """The documents with the column ``name`` of repeated windows, null if there are none."""
    found = stored(repeated_windows(documents), "repeated-windows", shuffled_much=True).withColumnRenamed("starts", name)
    return documents.join(found.hint("shuffle_hash"), "doc_id", "left")


def _keep(text: str | None, starts: np.ndarray | list[int] | None) -> tuple[list[bytes], int]:
    """The words outside the given windows, and how many there were."""
    words = (text or "").encode().split()
    if starts is None or not len(starts):
        return words, len(words)
    gone = covered(len(words), np.array(starts), WINDOW)
    return [w for w, g in zip(words, gone.tolist(), strict=True) if not g], len(words)


def removed_passages(documents: DataFrame) -> DataFrame:
    """What deduplication leaves of each text: ``doc_id, n_words, n_removed, kept_sha256``.

    A word goes when it lies in thirteen words in a row that also stand in a
    document with a smaller ``doc_id``.  Words are split at white space and
    compared as they are.  The digest is that of the kept words, joined by one
    space.  Null and blank texts have no words.  ``doc_id`` must be unique; a row
    with a null one keeps its whole text and takes nothing from others.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch.column(1), batch.column(2), strict=True):
                kept, n = _keep(text.as_py(), starts.as_py())
                rows.append((n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            n_words, n_removed, digests = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return _with_starts(texts, "repeated").select("doc_id", "text", "repeated").transform(
        map_batches, digest, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )


def drop_repeated_passages(documents: DataFrame, keep_words: int = 1) -> DataFrame:
    """The documents without repeated passages, with all their columns.

    Texts that repeat nothing stay as they are, line breaks included; in others
    the kept words are joined by one space.  Documents that keep fewer than
    ``keep_words`` words after a removal go.  The column ``n_chars`` follows the
    text where there is one.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.Series:
        kept = [None if s is None else _keep(t, s)[0] for t, s in zip(texts, repeated, strict=True)]
        return pd.Series([None if k is None else b" ".join(k).decode() for k in kept], dtype=object)

    repeated, rest = _free_name(documents, "repeated"), _free_name(documents, "rest")
    changed = F.col(repeated).isNotNull()
    left = _with_starts(documents, repeated).withColumn(rest, cut(F.when(changed, F.col("text")), repeated))
    enough = F.size(F.filter(F.split(rest, " "), lambda w: w != "")) >= keep_words
    left = left.where(~changed | enough).withColumn("text", F.when(changed, F.col(rest)).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        left = left.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return left.select(documents.columns)
