"""SimHash groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from flowvigil.llm import simhash

SCHEMA = "doc_id long, text string, code string, component int"  # two clashing names


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(codes: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in codes}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in codes:
        for k in codes:
            if k < i and (codes[i] ^ codes[k]).bit_count() <= 2:
                a, b = find(i), find(k)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in codes}


def _texts() -> dict[int, str | None]:
    """Made-up documents: copies, near copies, short, odd and long texts."""
    rng = random.Random(3)
    word = lambda: rng.choice(["alpha", "Beta", "déjà", "x", "of", "ÄB", "日本"]) + str(rng.randrange(40))
    texts: list = [None, "", " \n\t", "one", "ONE", "one two", "one two three", "Ä b\x0bc", "w " * 50]
    for _ in range(20):
        base = [word() for _ in range(rng.choice([20, 200, 600]))]
        texts.append(" ".join(base))
        for _ in range(5):
            near = list(base)
            near[rng.randrange(len(near))] = word()
            texts.append(" \t".join(near))
    texts.append(" ".join(word() for _ in range(70_000)))
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("crowd", [16, 1])
def test_groups_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    texts = _texts()
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA).repartition(3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_duplicates(table).collect()}
    codes = {i: _fingerprint(t) for i, t in texts.items()}
    groups = _components(codes)
    assert len({*groups.values()}) < len(groups) - 20
    assert got == {i: (f"{codes[i]:016x}", groups[i]) for i in texts}


@pytest.mark.parametrize("crowd", [16, 3])
def test_links_join_all_close_codes(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = np.random.default_rng(8)
    codes = set()
    for centre in rng.integers(0, 1 << 64, 12, np.uint64).tolist():
        for _ in range(40):  # many share a half
            flips = rng.integers(0, 64, rng.integers(0, 5)).tolist()
            codes.add(centre ^ sum(1 << f for f in {*flips}))
    signed = {i: c - (1 << 64) if c >> 63 else c for i, c in enumerate(sorted(codes))}
    links = simhash._links(spark.createDataFrame([(c,) for c in signed.values()], "code long")).collect()
    names = {c: i for i, c in signed.items()}
    root = _components({i: c % (1 << 64) for i, c in signed.items()})
    found = {i: i for i in names.values()}
    for _ in names:
        for a, b in links:
            found[names[a]] = found[names[b]] = min(found[names[a]], found[names[b]])
    assert found == root


def test_rows_without_an_id_and_empty_tables(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (7, "a b c d"), (None, "a text of its own"), (8, "something else here")]
    got = simhash.simhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (7, 5), (8, 8)]
    assert simhash.simhash_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
