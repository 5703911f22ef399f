"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, and fingerprints that differ in two bits at most are
linked.  Cut into two halves, such a pair has a half that differs in one bit at
most.  So each half is indexed with each of its bits left open in turn: halves
that differ in one bit share the entry that leaves this bit open, and equal
halves share all.  Fingerprints that meet in an entry are compared.

Where very many fingerprints share a half, they aren't compared in pairs.  Two
of them differ in two bits at most if and only if some third value lies within
one bit of both, and no value has more than 65 fingerprints so close to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowvigil.llm.components import connected_components
from flowvigil.llm.storage import map_batches, stored
from flowvigil.llm.words import ASCII_SPACES, Chunk, find_words, splitter, text_chunks, window_starts

SHINGLE = 3
SEED = 42
APART = 2
HALF = 32
# an entry with more fingerprints than this is searched through the values around them
CROWD = 16
_SPLIT = splitter(ASCII_SPACES, lower=True)
_BLOCK = 1 << 16


def fingerprints(chunk: Chunk) -> np.ndarray:
    """The fingerprint of each text: a bit is set if it is in over half of the shingles' hashes."""
    words = find_words(chunk, _SPLIT)
    sizes = np.diff(words.rows)
    # all words with one space after each, so that a shingle is a slice
    lengths = words.ends - words.starts
    begins = np.cumsum(lengths + 1) - lengths - 1
    joined = np.full(int((lengths + 1).sum()), ord(" "), np.uint8)
    inside = np.ones(len(joined), bool)
    inside[begins + lengths] = False
    joined[inside] = _SPLIT.folded[chunk.data[_SPLIT.in_word[chunk.data]]]
    short = (sizes > 0) & (sizes < SHINGLE)
    first = np.concatenate([window_starts(words.rows, SHINGLE), words.rows[:-1][short]])
    last = first + np.concatenate([np.full(len(first) - short.sum(), SHINGLE), sizes[short]]) - 1
    row = np.searchsorted(words.rows, first, "right") - 1
    votes, shingles = np.zeros((len(sizes), 64), np.int64), np.bincount(row, minlength=len(sizes))
    text = memoryview(joined)
    for k in range(0, len(first), _BLOCK):
        a, b = begins[first[k : k + _BLOCK]], (begins + lengths)[last[k : k + _BLOCK]]
        hashes = np.array([xxhash.xxh64_intdigest(text[i:j], SEED) for i, j in zip(a.tolist(), b.tolist(), strict=True)], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = row[k : k + _BLOCK]
        cuts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        np.add.at(votes, own[cuts], np.add.reduceat(bits, cuts, axis=0, dtype=np.int64))
    return np.packbits(2 * votes > shingles[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _read_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column(1)):
            codes = fingerprints(chunk)
            ids = batch.column(0).slice(chunk.first_row, len(codes))
            yield pa.RecordBatch.from_arrays([ids, pa.array(codes.view(np.int64))], names=["doc_id", "code"])


def _half(code: Column, high: int) -> Column:
    return F.shiftrightunsigned(code, HALF * high).bitwiseAND((1 << HALF) - 1)


def _bits_apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _links(codes: DataFrame) -> DataFrame:
    """Pairs of distinct codes that connect all codes which differ in two bits at most."""
    variants = [
        _half(F.col("code"), high).bitwiseAND(~(1 << bit)).bitwiseOR(F.lit((HALF * high + bit) << HALF))
        for high in (0, 1)
        for bit in range(HALF)
    ]
    # each code gets 64 entries, so few small tasks would become few large ones
    tasks = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    codes = codes.repartition(tasks, "code")
    entries = codes.select("code", F.explode(F.array(*variants)).alias("entry"))
    held = entries.groupBy("entry").agg(F.count("*").alias("held"), F.max("code").alias("code"))
    held = held.where("held > 1 and code is not null").select("entry", "held")
    shared = stored(entries.join(held.hint("shuffle_hash"), "entry"), "fingerprint-entries")

    few = shared.where(F.col("held") <= CROWD).select("entry", "code")
    pairs = (
        few.withColumnRenamed("code", "a")
        .join(few.withColumnRenamed("code", "b"), "entry")
        .where((F.col("a") < F.col("b")) & (_bits_apart("a", "b") <= APART))
        .select("a", "b")
        .distinct()
    )
    crowd = shared.where(F.col("held") > CROWD).select("code").distinct()
    around = F.array(F.col("code"), *(F.col("code").bitwiseXOR(F.lit(b)) for b in np.left_shift(1, np.arange(64)).tolist()))
    nearby = crowd.select("code", F.explode(around).alias("value"))
    stars = (
        nearby.select(F.min("code").over(Window.partitionBy("value")).alias("a"), F.col("code").alias("b"))
        .where("a < b")
        .distinct()
    )
    return pairs.union(stars)


def simhash_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of documents with close fingerprints: ``doc_id, fingerprint, component_id``.

    The fingerprint covers the whole text: its runs of three words, repeats
    included, words split at white space and A-Z taken as a-z.  A text of one or
    two words counts as one run; null and blank texts have the fingerprint zero,
    which links like any other.  Fingerprints that differ in two bits at most
    link their documents.  ``component_id`` is the smallest ``doc_id`` that links
    lead to, the document's own included.  ``doc_id`` must be unique; a row with a
    null one links no documents and gets the component of the documents with its
    fingerprint, or null without any.  Other columns are ignored.

    Equal fingerprints are joined first, so a group of copies counts once.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    coded = stored(documents.transform(map_batches, _read_codes, "doc_id long, code long"), "fingerprints")
    first = coded.where("doc_id is not null").groupBy("code").agg(F.min("doc_id").alias("first"))
    components = connected_components(_links(first.select("code")))
    placed = first.join(components.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "component", F.coalesce("component", "code")
    )
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    names = placed.join(smallest, "component").select("code", "component_id")
    return coded.join(names, "code", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )
