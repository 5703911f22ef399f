"""Mining of phrases whose words belong together, for each language.

All runs of up to four words are counted by their 64-bit hashes, and only frequent
ones are ever spelled out, each in one place.  The hashes are dealt to partitions.
Each partition keeps a Misra-Gries summary: at most so many counters that its
occurrences, divided by the threshold, are fewer.  Then every frequent run still
has a counter at the end, and a second look at the partition's hashes counts the
runs that remain exactly.

Texts are stored in blocks of a few megabytes of one language.  A block sends one
row of hashes to each partition.  For each frequent run, one of the blocks that
hold it gets its hash back and spells it out, so the work and the memory of a
block don't depend on how many runs are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowvigil.llm.storage import map_batches, stored
from flowvigil.llm.words import CHUNK_BYTES, Chunk, Words, hash_words, mix, splitter, window_hashes

LONGEST = 4
LEAST = 30
MOST_PHRASES = 2000
SWALLOWED = 80  # per cent of a phrase's occurrences that lie in a longer one
UNKNOWN = "und"
BLOCK_BYTES = 2 << 20
PARTITION_RUNS = 2_000_000
SPELLED_AT_ONCE = 1 << 15
SHARES = 128

_SPACE, _BREAK = 0x20, 0x0A
_SPLIT = splitter(bytes([_SPACE, _BREAK]), lower=False)
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\x0d\x09", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" "
)


def _word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.concatenate([[False], _SPLIT.in_word[data], [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return turns[::2], turns[1::2]


def plain_text(text: bytes) -> tuple[bytes, int]:
    """The words of a text, each followed by a space, or by a line break where a piece ends; and their number."""
    data = np.frombuffer(text.translate(_PLAIN), np.uint8)
    starts, ends = _word_bounds(data)
    if not len(starts):
        return b"", 0
    breaks = np.append(0, np.cumsum(data == _BREAK))
    after = np.append(starts[1:], len(data))
    last = breaks[after] > breaks[ends]
    last[-1] = True
    lengths = ends - starts
    out = np.full(int((lengths + 1).sum()), _SPACE, np.uint8)
    stops = np.cumsum(lengths + 1) - 1
    inside = np.ones(len(out), bool)
    inside[stops] = False
    out[inside] = data[_SPLIT.in_word[data]]
    out[stops[last]] = _BREAK
    return out.tobytes(), len(starts)


class _Block:
    """Texts of one language on their way into a block."""

    def __init__(self) -> None:
        self.raw: list[bytes] = []
        self.plain: list[bytes] = []
        self.waiting = self.size = self.words = 0

    def add(self, text: bytes) -> None:
        self.raw.append(text)
        self.waiting += len(text)
        self.size += len(text)
        if self.waiting >= CHUNK_BYTES:
            self.settle()

    def settle(self) -> None:
        text, n = plain_text(b"\n".join(self.raw))
        self.plain.append(text)
        self.words += n
        self.raw, self.waiting = [], 0


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_blocks: dict[str, _Block] = {}

    def close(lang: str) -> pa.RecordBatch:
        block = open_blocks.pop(lang)
        block.settle()
        number = int.from_bytes(np.random.default_rng().bytes(8), "little", signed=True)
        columns = [[number], [lang], [block.words], [b"".join(block.plain)]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "lang", "words", "text"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            block = open_blocks.setdefault(lang, _Block())
            block.add(text.as_py().encode())
            if block.size >= BLOCK_BYTES:
                yield close(lang)
            elif sum(b.size for b in open_blocks.values()) >= 4 * BLOCK_BYTES:  # many languages at once
                yield close(max(open_blocks, key=lambda k: open_blocks[k].size))
    for lang in list(open_blocks):
        yield close(lang)


class Runs(NamedTuple):
    """All runs of words of a block: their hashes, first words and lengths."""

    hashes: np.ndarray
    first: np.ndarray
    size: np.ndarray


def word_runs(text: np.ndarray, lang: str) -> tuple[Runs, np.ndarray, np.ndarray]:
    """The runs of up to four words within the pieces of a plain text, and where its words begin and end."""
    starts, ends = _word_bounds(text)
    offsets = np.array([0, len(text)])
    words = hash_words(Chunk(0, text, offsets), Words(starts, ends, np.array([0, len(starts)])), _SPLIT)
    piece = np.append(0, np.cumsum(text[ends] == _BREAK)[:-1]) if len(ends) else ends
    salt = np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little"))
    parts = []
    for size in range(1, LONGEST + 1):
        n = max(len(words) - size + 1, 0)
        first = np.flatnonzero(piece[:n] == piece[size - 1 :][:n])
        parts.append((mix(window_hashes(words, size)[first] ^ salt), first.astype(np.int32), np.full(len(first), size, np.int8)))
    return Runs(*map(np.concatenate, zip(*parts, strict=True))), starts, ends


def _packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes byte by byte, the lowest bytes first: the highest hardly differ and compress well."""
    return hashes.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64)[:, 0]


class Summary:
    """A Misra-Gries summary: counts of keys that are at most ``missed`` too low."""

    def __init__(self, capacity: int):
        self.capacity, self.missed = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, place = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, place, np.concatenate([self.counts, counts]))
        if len(keys) > self.capacity:
            cut = int(np.partition(total, -self.capacity - 1)[-self.capacity - 1])
            self.missed += cut
            keys, total = keys[total > cut], total[total > cut] - cut
        self.keys, self.counts = keys, total

    def frequent(self, least: int) -> np.ndarray:
        """All keys that may have occurred ``least`` times, in order."""
        return self.keys[self.counts + self.missed >= least]


def _portions(table: pa.Table, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The hashes of a partition with their rows and counts, about ``least`` or more at a time."""
    rows, keys, counts, size = [], [], [], 0
    for row, (k, c) in enumerate(zip(table["keys"], table["counts"], strict=True)):
        keys.append(_unpacked(k.as_buffer()))
        counts.append(np.frombuffer(c.as_buffer(), np.uint32))
        rows.append(np.full(len(keys[-1]), row))
        size += len(keys[-1])
        if size > least or row == table.num_rows - 1:
            yield np.concatenate(rows), np.concatenate(keys), np.concatenate(counts)
            rows, keys, counts, size = [], [], [], 0


def _frequent_hashes(blocks: DataFrame, partitions: int, least: int) -> DataFrame:
    """The hash and count of each frequent run, given to one of the blocks that hold it."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, lang, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                runs = word_runs(np.frombuffer(text.as_buffer(), np.uint8), lang.as_py())[0]
                keys, counts = np.unique(runs.hashes, return_counts=True)
                counts = counts.astype(np.uint32)
                # partitions are ranges of hashes
                found, at = np.unique(((keys >> np.uint64(32)) * np.uint64(partitions)) >> np.uint64(32), return_index=True)
                at = np.append(at, len(keys))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found.astype(np.int32)),
                        pa.array(np.full(len(found), number.as_py())),
                        pa.array([_packed(keys[a:b]) for a, b in zip(at, at[1:])], pa.binary()),
                        pa.array([counts[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()),
                    ],
                    names=["partition", "block", "keys", "counts"],
                )

    def count(table: pa.Table) -> pa.Table:
        total = sum(int(np.frombuffer(c.as_buffer(), np.uint32).sum(dtype=np.int64)) for c in table["counts"])
        summary = Summary(total // least + 1)
        for _, keys, counts in _portions(table, summary.capacity):
            summary.add(keys, counts)
        wanted = summary.frequent(least)
        n, row = np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.int64)
        for rows, keys, counts in _portions(table, summary.capacity) if len(wanted) else ():
            place = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
            known = wanted[place] == keys
            np.add.at(n, place[known], counts[known])
            row[place[known]] = rows[known]
        frequent = np.flatnonzero(n >= least)
        frequent = frequent[np.argsort(row[frequent], kind="stable")]
        found, at = np.unique(row[frequent], return_index=True)
        parts = np.split(frequent, at[1:]) if len(found) else []
        pa.default_memory_pool().release_unused()
        return pa.table(
            {
                "block": table["block"].take(pa.array(found, pa.int64())),
                "keys": pa.array([wanted[p].tobytes() for p in parts], pa.binary()),
                "counts": pa.array([n[p].tobytes() for p in parts], pa.binary()),
            }
        )

    sent = blocks.select("block", "lang", "text").transform(
        map_batches, send, "partition int, block long, keys binary, counts binary"
    )
    return sent.groupBy("partition").applyInArrow(count, "block long, keys binary, counts binary")


def spelled(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.ChunkedArray:
    """The stretches of a text from ``begin`` to ``end``, copied some at a time to save memory."""
    parts = []
    for k in range(0, len(begin), SPELLED_AT_ONCE):
        first, lengths = begin[k : k + SPELLED_AT_ONCE], (end - begin)[k : k + SPELLED_AT_ONCE]
        offsets = np.append(0, np.cumsum(lengths))
        letters = data[np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], lengths)]
        phrases = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))
        parts.append(pc.cast(phrases, pa.string()))
    return pa.chunked_array(parts, pa.string())


def _spelled_out(blocks: DataFrame, frequent: DataFrame) -> DataFrame:
    """The frequent runs as text."""

    def spell(texts: pa.Table, frequent: pa.Table) -> pa.Table:
        if not texts.num_rows or not frequent.num_rows:
            return pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()), "size": pa.array([], pa.int32()), "f": pa.array([], pa.int64())})
        joined = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in frequent[name]])
        wanted, n = joined("keys", np.uint64), joined("counts", np.int64)
        order = np.argsort(wanted)
        wanted, n = wanted[order], n[order]
        data, lang = np.frombuffer(texts["text"][0].as_buffer(), np.uint8), texts["lang"][0].as_py()
        runs, starts, ends = word_runs(data, lang)
        place = np.minimum(np.searchsorted(wanted, runs.hashes), len(wanted) - 1)
        left = np.flatnonzero(wanted[place] == runs.hashes)
        found, at = np.unique(place[left], return_index=True)
        at = left[at]
        phrases = spelled(data, starts[runs.first[at]], ends[runs.first[at] + runs.size[at] - 1])
        pa.default_memory_pool().release_unused()
        return pa.table(
            {
                "lang": pa.array([lang]).take(pa.array(np.zeros(len(at), np.int64))),
                "phrase": phrases,
                "size": pa.array(runs.size[at], pa.int32()),
                "f": pa.array(n[found], pa.int64()),
            }
        )

    texts = blocks.select("block", "lang", "text")
    return (
        texts.groupBy("block")
        .cogroup(frequent.groupBy("block"))
        .applyInArrow(spell, "lang string, phrase string, size int, f long")
    )


def frequent_runs(documents: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Runs of up to four words that occur ``least`` times: ``lang, phrase, size, f``; and ``lang, n``, the words of each language."""
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = stored(texts.transform(map_batches, _blocks, "block long, lang string, words long, text binary"), "text-blocks")
    words = blocks.groupBy("lang").agg(F.sum("words").alias("n"))
    total = blocks.agg(F.sum("words")).first()[0] or 0
    partitions = LONGEST * total // PARTITION_RUNS + 1
    frequent = stored(_frequent_hashes(blocks, partitions, least), "frequent-hashes", shuffled_much=True)
    return stored(_spelled_out(blocks, frequent), "frequent-runs"), words


def _words(phrase: str, first: int, count: int) -> Column:
    """``count`` words of a phrase from word number ``first`` on, or null if it has no more."""
    own = F.slice(F.split(phrase, " "), first, count)
    return F.when(F.size(F.split(phrase, " ")) >= first + count - 1, F.concat_ws(" ", own))


def collocations(documents: DataFrame, least: int = LEAST, most: int = MOST_PHRASES) -> DataFrame:
    """The phrases of each language whose words belong together most closely.

    Texts count A-Z as a-z; they are split into pieces at ``.,;:!?`` and line
    breaks, and pieces into words at spaces and tabs.  Phrases are two to four
    words in a row within a piece that occur at least ``least`` times.  ``a``
    counts a phrase; ``l`` and ``r`` count the two parts that it falls into at the
    cut that makes it look weakest, and ``score`` is 2,000,000 a / (l + r), rounded
    down.  A phrase goes if at least 80 % of its occurrences are explained by one
    longer phrase that contains it.  The first ``most`` phrases of each language
    are returned by score, then ``a``, then phrase: ``lang, rank, phrase, a, l, r,
    n, score`` with ``n``, the number of words of the language.  A null ``lang``
    counts as ``und``; null and empty texts have no words.  Repeated rows count
    each time; other columns are ignored.
    """
    frequent, words = frequent_runs(documents, least)
    phrases = frequent.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"))
    inner = [(k, n) for n in range(2, LONGEST) for k in range(1, LONGEST - n + 2)]
    longer = (
        phrases.where("size > 2")
        .select("lang", "size", "a", F.explode(F.array(*(F.struct(_words("phrase", k, n).alias("phrase"), F.lit(n).alias("n")) for k, n in inner))).alias("part"))
        .where("part.phrase is not null and part.n < size")
        .groupBy("lang", F.col("part.phrase").alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    kept = (
        phrases.join(longer, ["lang", "phrase"], "left")
        .where(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {SWALLOWED}")
        .drop("longer")
    )
    cuts = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    parts = kept.select("lang", "phrase", "size", "a", cuts).select(
        "*",
        F.expr("substring_index(phrase, ' ', cut)").alias("first"),
        F.expr("substring_index(phrase, ' ', cut - size)").alias("rest"),
    )
    side = lambda part, name: frequent.select("lang", F.col("phrase").alias(part), F.col("f").alias(name))
    scored = parts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    # the best of each share of a language first, so that no task sorts all its phrases
    shares = weakest.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    best = lambda *groups: F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("at.score"), F.desc("a"), "phrase"))
    leading = shares.withColumn("rank", best("lang", "share")).where(F.col("rank") <= most)
    ranked = leading.withColumn("rank", best("lang")).where(F.col("rank") <= most)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "at.l", "at.r", "n", "at.score")
