"""Near-duplicate documents: an exact Jaccard join over word n-grams.

Sets are joined by partitioning the universe.  Hashing deals all shingles to
segments, whose number depends on the size band of a set.  Two sets that are
similar enough differ in fewer shingles than they have filled segments, so at
least one segment holds the same subset in both (pigeonhole).  Each set indexes
as many segment subsets as that takes, the cheapest way first:

* one entry for each of some segments, where enough segments are filled;
* else also the subsets with one shingle left out, which find segments that
  differ by one shingle and so count twice;
* else, for sets that sit in very few segments, their single shingles too.

Subsets shared by very many sets are costly.  Sets index a few more segments
than they need, and pairs that meet in such subsets only are skipped while one of
the two has enough others.  Sets without enough others, as those that hold a
widespread passage, are indexed again among themselves by their least common
subsets.  What remains is checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowvigil.llm.components import connected_components
from flowvigil.llm.storage import map_batches, stored
from flowvigil.llm.words import (
    ASCII_SPACES,
    Chunk,
    find_words,
    hash_words,
    mix,
    splitter,
    text_chunks,
    window_hashes,
    window_starts,
)

SHINGLE = 5
# sets are linked when 4 * |intersection| >= 3 * |union|
SPARE = 0.15
COMMON = 16
CENTRES = 12
SKETCH = 16  # 64-bit words of the shortest sketches
FIRST = 16  # entries by which two sets know that they have met before
_SPLIT = splitter(ASCII_SPACES, lower=True)
_BITS = 55
_MASK = np.uint64((1 << _BITS) - 1)
_ONE = np.uint64(1)


class Sets(NamedTuple):
    """Sorted distinct shingle hashes; ``bounds`` gives each row's range."""

    bounds: np.ndarray
    items: np.ndarray


def _by_row(rows: np.ndarray, values: np.ndarray, n: int) -> Sets:
    """Sort values of 55 bits within their rows and drop repeats."""
    keys = np.sort(rows.astype(np.uint64) << np.uint64(_BITS) | values)
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    bounds = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << np.uint64(_BITS))
    return Sets(bounds, keys & _MASK)


def shingle_sets(chunk: Chunk) -> Sets:
    """The five-word shingles of each text; a shorter text is one shingle of all its words."""
    words = find_words(chunk, _SPLIT)
    hashes = hash_words(chunk, words, _SPLIT)
    sizes = np.diff(words.rows)
    rows, values = [], []
    for size in range(1, SHINGLE + 1):
        at = window_starts(words.rows, SHINGLE) if size == SHINGLE else words.rows[:-1][sizes == size]
        rows.append(np.searchsorted(words.rows, at, "right") - 1)
        values.append(window_hashes(hashes, size)[at] & _MASK if len(at) else np.zeros(0, np.uint64))
    return _by_row(np.concatenate(rows), np.concatenate(values), len(sizes))


def _summed(cells: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of 64-bit values by cell; exact below two million values in a cell."""
    low = np.bincount(cells, (values & np.uint64(0xFFFFFFFF)).astype(float), n)
    high = np.bincount(cells, (values >> np.uint64(32)).astype(float), n)
    return low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))


def set_keys(sets: Sets) -> np.ndarray:
    """One 64-bit key for each set: equal sets have equal keys."""
    sizes = np.diff(sets.bounds)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return mix(_summed(rows, mix(sets.items), len(sizes)) + sizes.astype(np.uint64)).view(np.int64)


def parity_sketches(sets: Sets) -> list[np.ndarray]:
    """Bits that tell whether an odd number of items hash to them.

    The sketches of two sets differ in no more bits than the sets in items.  A
    sketch has 1024 bits, or by powers of two about as many as its set items, and can
    be folded to half its length.
    """
    sizes = np.diff(sets.bounds)
    bits = np.maximum(64 * SKETCH, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    base = np.cumsum(bits) - bits
    cell = (mix(sets.items + _ONE) % np.repeat(bits, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(cell + np.repeat(base, sizes), minlength=bits.sum()) & 1
    words = np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)
    return np.split(words, np.cumsum(bits // 64)[:-1])


class Entries(NamedTuple):
    """Index entries of sets under one size band; ``spare`` is how many may be passed over."""

    rows: np.ndarray
    values: np.ndarray
    spare: np.ndarray


def _spare(sizes: np.ndarray) -> np.ndarray:
    """How many entries sets of these sizes index beyond those they need."""
    return np.ceil(SPARE * (sizes // 3 + 1)).astype(np.int64)


def index_entries(sets: Sets, band: np.ndarray, top: np.ndarray, every: bool = False) -> Entries:
    """Segment subsets of each set for its size band, whose largest sets have ``top`` items.

    With ``every``, all filled segments are indexed.
    """
    sizes = np.diff(sets.bounds)
    most_apart = sizes // 3
    segments = top // 2 + 1
    row = np.repeat(np.arange(len(sizes)), sizes)
    base = np.cumsum(segments) - segments
    place = mix(sets.items ^ mix(band.astype(np.uint64) + _ONE)[row]) >> np.uint64(32)
    cell = base[row] + ((place * segments[row].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    scrambled = mix(sets.items)
    total = int(segments.sum())
    held = np.bincount(cell, minlength=total)
    sums = _summed(cell, scrambled, total)
    owner = np.repeat(np.arange(len(sizes)), segments)
    label = mix((np.arange(total) - base[owner]).astype(np.uint64) * np.uint64(64) + band[owner].astype(np.uint64))
    filled = held > 0
    n_filled = np.bincount(owner[filled], minlength=len(sizes))
    subsets = _by_row(owner[filled], mix(sums[filled] ^ label[filled]) & _MASK, len(sizes))
    enough = n_filled > most_apart
    wanted = np.where(enough & (not every), most_apart + 1 + _spare(sizes), n_filled)
    per_row = np.diff(subsets.bounds)
    rank = np.arange(len(subsets.items)) - np.repeat(subsets.bounds[:-1], per_row)
    owners = np.repeat(np.arange(len(sizes)), per_row)
    taken = rank < wanted[owners]
    rows, values = [owners[taken]], [subsets.items[taken]]
    spare = np.where(enough, np.minimum(wanted, per_row) - most_apart - 1, -1)
    if not enough.all():
        reach = np.bincount(owner, np.minimum(held, 2), len(sizes))
        one_out = ~enough[row] & (held[cell] > 1)
        rows.append(row[one_out])
        values.append(mix((sums[cell] - scrambled)[one_out] ^ label[cell][one_out]) & _MASK)
        alone = ((reach <= most_apart) & ~enough)[row]
        rows.append(row[alone])
        values.append(mix(scrambled[alone] + _ONE) & _MASK)
    return Entries(np.concatenate(rows), np.concatenate(values), spare)


def _bands(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size bands end at 8, 32, 128, ...: the band of each size and its end."""
    band = np.maximum(np.ceil(np.log2(np.maximum(sizes, 1) / 8) / 2), 0).astype(np.int64)
    return band, 8 << (2 * band)


def _read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column(1)):
            sets = shingle_sets(chunk)
            sizes = np.diff(sets.bounds)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(chunk.first_row, len(sizes)),
                    pa.array(sizes, pa.int64()),
                    pa.array(set_keys(sets), mask=sizes == 0),
                    pa.array(parity_sketches(sets), pa.list_(pa.int64())),
                ],
                names=["doc_id", "n", "key", "sketch"],
            )


def _banded_entries(sets: Sets, keep: np.ndarray, every: bool = False) -> Iterator[tuple]:
    """Rows, their bands and their entries, for each band that the kept sets index in."""
    sizes = np.diff(sets.bounds)
    band, top = _bands(sizes)
    for own in (keep, keep & (4 * sizes // 3 > top)):  # also where larger partners index
        rows = np.flatnonzero(own)
        if len(rows):
            part = Sets(np.append(0, np.cumsum(sizes[rows])), sets.items[np.repeat(own, sizes)])
            yield rows, band[rows], index_entries(part, band[rows], top[rows], every)
        band, top = band + 1, top * 4


def _read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        for chunk in text_chunks(batch.column(0)):
            sets = shingle_sets(chunk)
            sizes, keys = np.diff(sets.bounds), set_keys(sets)
            new = np.zeros(len(sizes), bool)
            for k in np.flatnonzero(sizes):
                new[k] = keys[k] not in seen
                seen.add(keys[k])
            for rows, band, entries in _banded_entries(sets, new):
                # the smallest partners have the fewest entries to spare
                least = _spare(-(-3 * sizes[rows] // 4))
                short = entries.spare < _spare(sizes[rows])
                passed = np.minimum(np.minimum(entries.spare, least), (1 << 22)) + 1
                about = (band << 24) + (short.astype(np.int64) << 23) + passed
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(entries.values.view(np.int64)),
                        pa.array(keys[rows][entries.rows]),
                        pa.array(about[entries.rows], pa.int32()),
                    ],
                    names=["entry", "key", "about"],
                )


def _read_all_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column(1)):
            sets = shingle_sets(chunk)
            sizes = np.diff(sets.bounds)
            keys = batch.column(0).to_numpy()[chunk.first_row : chunk.first_row + len(sizes)]
            for rows, band, entries in _banded_entries(sets, sizes > 0, every=True):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(entries.values.view(np.int64)),
                        pa.array(keys[rows][entries.rows]),
                        pa.array(band[entries.rows], pa.int32()),
                        pa.array((sizes[rows] // 3 + 1)[entries.rows], pa.int32()),
                    ],
                    names=["entry", "key", "band", "need"],
                )


def _bits_apart(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ, the longer one folded."""
    half = lambda s: F.zip_with(
        F.slice(s, F.lit(1), F.size(s).bitwiseAND(-2) / F.lit(2)),
        F.slice(s, (F.size(s) / 2 + 1).cast("int"), (F.size(s) / 2).cast("int")),
        lambda x, y: x.bitwiseXOR(y),
    )
    a, b = F.when(F.size(a) > F.size(b), half(a)).otherwise(a), F.when(F.size(b) > F.size(a), half(b)).otherwise(b)
    apart = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(apart, F.lit(0), lambda n, x: n + x)


def _similar(pairs: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of set keys whose sets are similar enough, checked on the texts."""
    side = lambda x: sets.select(F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}"))
    likely = stored(
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where("4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b)")
        .where(7 * _bits_apart(F.col("s_a"), F.col("s_b")) <= F.col("n_a") + F.col("n_b"))
        .select("a", "b"),
        "likely-pairs",
    )
    wanted = likely.select(F.explode(F.array("a", "b")).alias("key")).distinct().join(sets, "key")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                found = shingle_sets(chunk)
                items = pa.ListArray.from_arrays(
                    pa.array(found.bounds, pa.int32()), pa.array(found.items.view(np.int64))
                )
                keys = batch.column(0).slice(chunk.first_row, len(items))
                yield pa.RecordBatch.from_arrays([keys, items], names=["key", "items"])

    texts = documents.join(wanted.select("doc_id", "key").hint("shuffle_hash"), "doc_id").select("key", "text")
    items = stored(texts.transform(map_batches, read, "key long, items array<long>"), "shingles").dropDuplicates(["key"])
    common = F.size(F.array_intersect("i_a", "i_b"))
    side = lambda x: items.select(F.col("key").alias(x), F.col("items").alias(f"i_{x}"))
    return (
        likely.join(side("a"), "a")
        .join(side("b"), "b")
        .where(7 * common >= 3 * (F.size("i_a") + F.size("i_b")))
        .select("a", "b")
    )


def _with_component(keyed: DataFrame, components: DataFrame) -> DataFrame:
    """Add each key's component; a key without links is its own."""
    return keyed.join(components.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key")
    )


def _as_links(components: DataFrame) -> DataFrame:
    """Known components as links: each node with its component, so that no path is long."""
    return components.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _short_sketches(sets: DataFrame) -> DataFrame:
    """The sketches of sets, folded to the shortest length, with one column for each word."""
    word = lambda i: F.aggregate(
        F.filter("sketch", lambda _, at: at % SKETCH == i), F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y)
    )
    return sets.select("key", "n", *(word(i).alias(f"word_{i}") for i in range(SKETCH)))


def _meetings(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of keys from different components that meet in an entry where one of them asks.

    Pairs whose sizes or sketches differ too much are left out.  The component that
    holds most of an entry's sets is only compared with the others, never within
    itself, so a large group of near copies costs no more than its size.  Of entries
    with the same sets, as a shared passage fills many, one is used.  Sets that meet in
    many entries form a pair in the first of them, and seldom in another one.
    """
    main = (
        entries.groupBy("entry", "component")
        .agg(
            F.count("*").alias("held"),
            F.max("asks").alias("asked"),
            F.bit_xor(F.xxhash64("key", "asks")).alias("who"),
        )
        .groupBy("entry")
        .agg(
            F.max_by("component", F.struct("held", "component")).alias("main"),
            F.max("asked").alias("asked"),
            F.count("*").alias("n"),
            F.bit_xor("who").alias("who"),
        )
        .where("asked and n > 1")
        .groupBy("who")
        .agg(F.min(F.struct("entry", "main")).alias("one"))
        .select("one.*")
    )
    outside = (F.col("component") != F.col("main")).alias("outside")
    held = (
        entries.join(main, "entry")
        .groupBy("key")
        .agg(
            F.first("component").alias("component"),
            F.sort_array(F.collect_set(F.struct("entry", "asks", outside))).alias("held"),
        )
        .withColumn("first", F.slice(F.filter("held", lambda x: x.asks).entry, 1, FIRST))
    )
    rows = stored(held.join(_short_sketches(sets), "key").select("*", F.inline("held")).drop("held"), "meetings")
    apart = (F.bit_count(F.col(f"a.word_{i}").bitwiseXOR(F.col(f"b.word_{i}"))) for i in range(SKETCH))
    # where both ask, they have formed a pair
    met = F.array_min(F.array_intersect("a.first", "b.first"))
    likely = (
        (F.col("a.entry") == F.col("b.entry"))
        & (F.col("a.component") != F.col("b.component"))
        & (4 * F.least("a.n", "b.n") >= 3 * F.greatest("a.n", "b.n"))
        & (7 * sum(apart, F.lit(0)) <= F.col("a.n") + F.col("b.n"))
        & (F.coalesce(met, F.col("a.entry")) >= F.col("a.entry"))
    )
    once = (F.col("a.key") < F.col("b.key")) | ~(F.col("b.asks") & F.col("b.outside"))
    pair = [F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b")]
    from_outside = rows.where("asks and outside").alias("a").join(rows.alias("b"), likely & once).select(*pair)
    from_main = rows.where("asks and not outside").alias("a").join(rows.where("outside and not asks").alias("b"), likely).select(*pair)
    return from_outside.union(from_main)


def _open_entries(placed: DataFrame) -> DataFrame:
    """Entries that several components share, and how many sets hold them."""
    return (
        placed.groupBy("entry")
        .agg(
            F.min("component").alias("x"),
            F.max("component").alias("y"),
            F.count("*").alias("sets"),
        )
        .where("x <> y")
        .select("entry", "sets")
    )


def _rarest_entries(keys: DataFrame, sets: DataFrame, documents: DataFrame, components: DataFrame) -> DataFrame:
    """The least common subsets of the sets ``keys``: similar sets meet in one of them.

    Each set takes as many of its subsets as pigeonhole asks for, in one order for
    all sets: first those that no other component holds, then by how many hold them.
    """
    texts = documents.join(keys.join(sets, "key").select("doc_id", "key").hint("shuffle_hash"), "doc_id")
    entries = stored(
        _with_component(
            texts.select("key", "text").transform(
                map_batches, _read_all_entries, "entry long, key long, band int, need int"
            ),
            components,
        ),
        "all-entries",
    )
    rarest = Window.partitionBy("key", "band").orderBy(F.coalesce("sets", F.lit(0)), "entry")
    return stored(
        entries.join(_open_entries(entries), "entry", "left")
        .withColumn("rank", F.row_number().over(rarest))
        .where("rank <= need and sets is not null")
        .select("entry", "key"),
        "rarest-entries",
    )


def _centre_pairs(entries: DataFrame) -> DataFrame:
    """Each key with some keys that it often meets, which are the same for most of a group.

    In a large group of loosely similar sets, nearly all are similar to one of them.
    """
    names = [f"centre_{i}" for i in range(CENTRES)]
    centres = entries.groupBy("entry").agg(
        *(F.min_by("key", F.xxhash64("key", F.lit(i))).alias(name) for i, name in enumerate(names))
    )
    often = entries.join(centres, "entry").groupBy("key").agg(*(F.mode(name).alias(name) for name in names))
    return (
        often.select("key", F.explode(F.array_distinct(F.array(*names))).alias("centre"))
        .where("key <> centre")
        .select(F.least("key", "centre").alias("a"), F.greatest("key", "centre").alias("b"))
        .distinct()
    )


def _all_links(members: DataFrame, links: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Links that connect the same sets as ``links`` do, and those between sets not connected yet."""
    components = connected_components(links)
    placed = _with_component(members, components)
    entries = _open_entries(placed).withColumn("common", F.col("sets") > COMMON)
    left = stored(placed.join(entries, "entry"), "open-entries")
    # sets that have too few other entries to pass over the common ones
    bound = stored(
        left.where("common")
        .groupBy("key", "about")
        .count()
        .where(F.col("count") > F.col("about") % (1 << 23) - 1)
        .groupBy("key")
        .agg(F.max(F.col("about").bitwiseAND(1 << 23) > 0).alias("short")),
        "bound-sets",
    )
    rarest = _rarest_entries(bound.select("key"), sets, documents, components)
    links = _as_links(components).union(_similar(_centre_pairs(rarest), sets, documents))
    components = stored(connected_components(links), "components")
    left = left.join(bound, "key", "left").select(
        "entry", "key", (~F.col("common") | F.coalesce("short", F.lit(False))).alias("asks")
    )
    # the same subset can be common in one index and rare in the other
    rarest = rarest.select(F.xxhash64("entry").alias("entry"), "key", F.lit(True).alias("asks"))
    meetings = _meetings(_with_component(left.union(rarest), components), sets)
    return _as_links(components).union(_similar(meetings.distinct(), sets, documents))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of documents linked by near-equal texts: ``doc_id, n_shingles, component_id``.

    Two documents link when the Jaccard similarity of their five-word shingles is
    0.75 or more.  Words are split at white space, and A-Z count as a-z; a text
    of fewer than five words is one shingle.  ``component_id`` is the smallest
    ``doc_id`` that links lead to, the document's own included.  Null and blank
    texts have no shingles and no links.  ``doc_id`` must be unique; other
    columns are ignored.  A row with a null ``doc_id`` links no documents: it gets
    the component of the documents with the same shingles, or null without any.

    Shingles are compared by 55-bit hashes.  Equal sets are joined first, so a
    group of copies counts as one set, and groups of near copies are linked to
    their smallest member before any other pairs are formed.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    keyed = stored(
        documents.transform(map_batches, _read_sets, "doc_id long, n long, key long, sketch array<long>"), "shingle-sets"
    )
    documents = documents.where("doc_id is not null")
    sets = stored(
        keyed.where("key is not null and doc_id is not null")
        .groupBy("key", "n")
        .agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
        .select("key", "n", "first.doc_id", "first.sketch"),
        "distinct-sets",
    )
    entries = (
        documents.select("text")
        .transform(map_batches, _read_entries, "entry long, key long, about int")
        .repartition("entry")
    )
    # reading all columns here, too, lets Spark make and shuffle the entries only once
    shared = (
        entries.groupBy("entry")
        .agg(F.min("key").alias("centre"), F.max("key").alias("other"), F.max("about").alias("about"))
        .where("centre <> other and about is not null")
        .select("entry", "centre")
    )
    members = stored(entries.join(shared.hint("shuffle_hash"), "entry").distinct(), "shared-entries", shuffled_much=True)
    # near copies share most entries with the smallest of them
    stars = (
        members.where("key <> centre")
        .groupBy(F.col("centre").alias("a"), F.col("key").alias("b"))
        .count()
        .where("count > 1")
        .select("a", "b")
    )
    links = stored(_similar(stars, sets, documents), "star-links")
    found = connected_components(_all_links(members, links, sets, documents))
    placed = _with_component(sets, found)
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = placed.join(smallest, "component").select("key", "component_id")
    return keyed.join(names, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The first document of each group of near duplicates, with all its columns.

    Rows with a null ``doc_id`` are left out.
    """
    kept = near_duplicates(documents).where("doc_id = component_id").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi").select(documents.columns)
