"""Benchmark decontamination: find benchmark passages inside training documents.

A prefix-filtered set join.  An item is cut into windows of ten words.  A
window can only occur where all of its four-word shingles occur, so it is
enough to look up one of them: its rarest, by the shingle counts of all items.
Each occurrence of such a shingle proposes one place for the window; the place
must lie inside the document (length and position bounds), and all of the
window's words must match there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowvigil.llm.storage import map_batches
from flowvigil.llm.words import (
    ASCII_NON_ALNUM,
    covered,
    find_words,
    hash_words,
    splitter,
    text_chunks,
    window_hashes,
)

WINDOW = 10
SHINGLE = 4
ITEMS_PER_PASS = 50_000
WORDS_PER_PASS = 5_000_000
_SPLIT = splitter(ASCII_NON_ALNUM, lower=True)


class _Index:
    """The windows of some items, found by their rarest shingle."""

    def __init__(self, items: list[tuple[int, str | None]]):
        words, owner, starts, sizes = [], [], [], []
        ids = np.array([i for i, _ in items], np.int64)
        base = 0
        for chunk in text_chunks(pa.array([t for _, t in items], pa.string())):
            found = find_words(chunk, _SPLIT)
            words.append(hash_words(chunk, found, _SPLIT))
            for k, (a, b) in enumerate(zip(found.rows[:-1], found.rows[1:], strict=True)):
                n = b - a
                if n:
                    at = np.arange(max(n - WINDOW, 0) + 1) + a + base
                    starts.append(at)
                    owner.append(np.full(len(at), ids[chunk.first_row + k]))
                    sizes.append(np.full(len(at), min(n, WINDOW)))
            base += len(words[-1])
        self.words = np.concatenate([*words, np.zeros(0, np.uint64)])
        join = lambda xs: np.concatenate([*xs, np.zeros(0, np.int64)]).astype(np.int64)
        self.owner, self.start, self.size = join(owner), join(starts), join(sizes)
        self.widths = []
        for width in np.unique(np.minimum(self.size, SHINGLE)):
            tokens = window_hashes(self.words, int(width))
            of = np.flatnonzero(np.minimum(self.size, SHINGLE) == width)
            _, group, count = np.unique(tokens, return_inverse=True, return_counts=True)
            rarity = count[group]
            best, shift = np.full(len(of), np.iinfo(np.int64).max), np.zeros(len(of), np.int64)
            for k in range(WINDOW - int(width) + 1):
                fits = k + width <= self.size[of]
                at = np.where(fits, self.start[of] + k, self.start[of])
                better = fits & (rarity[at] < best)
                best[better], shift[better] = rarity[at][better], k
            prefix = tokens[self.start[of] + shift]
            order = np.argsort(prefix, kind="stable")
            self.widths.append((int(width), prefix[order], of[order], shift[order]))

    def occurrences(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and first words of all their occurrences within one row."""
        windows, places = [], []
        row_end = np.repeat(rows[1:], np.diff(rows))
        row_start = np.repeat(rows[:-1], np.diff(rows))
        for width, prefix, of, shift in self.widths:
            tokens = window_hashes(words, width)
            lo = np.searchsorted(prefix, tokens, "left")
            hit = np.flatnonzero(prefix[np.minimum(lo, len(prefix) - 1)] == tokens)
            lo = lo[hit]
            n = np.searchsorted(prefix, tokens[hit], "right") - lo
            entry = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
            token_at = np.repeat(hit, n)
            window, at = of[entry], token_at - shift[entry]
            inside = (at >= row_start[token_at]) & (at + self.size[window] <= row_end[token_at])
            window, at = window[inside], at[inside]
            for k in range(WINDOW):
                more = k < self.size[window]
                own = self.words[np.where(more, self.start[window] + k, 0)]
                same = ~more | (own == words[np.where(more, at + k, 0)])
                window, at = window[same], at[same]
            windows.append(window)
            places.append(at)
        none = np.zeros(0, np.int64)
        return np.concatenate([*windows, none]), np.concatenate([*places, none])


def _passes(items: DataFrame) -> list[DataFrame]:
    """The items in parts that are small enough to send to every executor."""
    size = items.agg(
        F.count("*").alias("n"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")
    ).first()
    parts = 1 + max(size["n"] // ITEMS_PER_PASS, size["chars"] // (5 * WORDS_PER_PASS))
    if parts == 1:
        return [items]
    return [items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k) for k in range(parts)]


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Runs of document words that also stand in a benchmark item.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    Returns ``doc_id, n_words, item_ids, starts, ends``: one row per document
    and pass over the items, with the items found and the covered word ranges.
    Words are runs of letters A-Z in any case, digits and non-ASCII characters.
    An item of fewer than ten words is one window; null and empty texts have no
    words and match nothing.  Repeated items are all reported.

    The items are sent to the executors in parts of bounded size, with one pass
    over the documents for each part.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null")
    found = None
    for part in _passes(items):
        index = documents.sparkSession.sparkContext.broadcast(
            [(r["item_id"], r["text"]) for r in part.collect()]
        )

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            windows = _Index(index.value)
            for batch in batches:
                ids = batch.column(0)
                for chunk in text_chunks(batch.column(1)):
                    words = find_words(chunk, _SPLIT)
                    rows = words.rows
                    hashes = hash_words(chunk, words, _SPLIT)
                    window, at = windows.occurrences(hashes, rows)
                    hit = covered(len(hashes), at, windows.size[window])
                    row_of = np.searchsorted(rows, at, "right") - 1
                    out = []
                    touched = set(row_of.tolist())
                    for k in range(len(rows) - 1):
                        a, b = rows[k], rows[k + 1]
                        if k not in touched:
                            out.append((int(b - a), [], [], []))
                            continue
                        own = hit[a:b]
                        edge = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]]).astype(int)))
                        which = np.unique(windows.owner[window[row_of == k]])
                        out.append((int(b - a), which.tolist(), edge[::2].tolist(), edge[1::2].tolist()))
                    n_words, item_ids, starts, ends = zip(*out, strict=True)
                    longs = pa.list_(pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.slice(chunk.first_row, len(out)),
                            pa.array(n_words, pa.int64()),
                            *(pa.array(x, longs) for x in (item_ids, starts, ends)),
                        ],
                        names=["doc_id", "n_words", "item_ids", "starts", "ends"],
                    )

        hits = documents.select(F.col("doc_id").cast("long"), "text").transform(
            map_batches, scan,
            "doc_id long, n_words long, item_ids array<long>, starts array<long>, ends array<long>",
        )
        found = hits if found is None else found.unionByName(hits)
    return found


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document stands in the benchmark: one row per ``doc_id``.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated,
    item_ids``.  ``item_ids`` is sorted as text, which is also the order behind
    the digest.
    """
    merged = (
        benchmark_hits(documents, benchmark)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("items"),
            F.flatten(F.collect_list(F.arrays_zip("starts", "ends"))).alias("runs"),
        )
    )
    # ranges found in different passes can overlap: count each word once
    step = lambda acc, run: F.struct(
        (acc["n"] + F.greatest(run["ends"] - F.greatest(run["starts"], acc["upto"]), F.lit(0))).alias("n"),
        F.greatest(acc["upto"], run["ends"]).alias("upto"),
    )
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return merged.select(
        "doc_id",
        "n_words",
        F.aggregate(F.array_sort("runs"), start, step, lambda acc: acc["n"]).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
        names.alias("item_ids"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns."""
    bad = benchmark_hits(documents, benchmark).where(F.size("item_ids") > 0).select("doc_id")
    return documents.join(bad.distinct(), "doc_id", "left_anti").select(documents.columns)
