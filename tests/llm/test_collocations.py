"""Phrase mining against brute force, and the guarantee of its summaries."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from flowvigil.llm import collocations as mining

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"  # two clashing names


def _phrases(rows, least, most):
    counts, words = {}, Counter()
    for _, text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            part = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(part)
            own.update(tuple(part[k : k + n]) for n in range(1, 5) for k in range(len(part) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[k : k + len(p)] == p for k in range(len(q) - len(p) + 1))
        ranked = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(p, q) for q, b in found.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def _rows():
    """Made-up texts: fixed phrases among random words, odd characters, null and long texts."""
    rng = random.Random(4)
    fixed = ["New York City", "new york", "of the", "je ne sais quoi", "a\x01b c\x1fd", "日本 語", "x\x7fy   z"]
    word = lambda: rng.choice(["the", "of", "a", "Île", "city", "york", "new", "w%d" % rng.randrange(30)])
    text = lambda n: "".join(
        rng.choice([word(), word(), rng.choice(fixed)]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b!? "])
        for _ in range(n)
    )
    rows = [(i, text(rng.randrange(80)), rng.choice(["en", "fr", None, "und", "a-language", "a-language2"]), "p", 1) for i in range(120)]
    return [*rows, (200, None, "en", "p", 1), (201, "", None, "p", 1), (202, text(30_000), "long", "p", 1), (203, " .", "none", "p", 1), rows[0]]


@pytest.mark.parametrize(("runs", "most"), [(8_000_000, 2000), (3_000, 7)])
def test_phrases_equal_brute_force(spark, monkeypatch, runs, most):
    monkeypatch.setattr(mining, "PARTITION_RUNS", runs)
    rows = _rows()
    got = mining.collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least=6, most=most)
    assert sorted(tuple(r) for r in got.collect()) == _phrases(rows, 6, most)


def test_no_texts(spark):
    assert mining.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mining.collocations(spark.createDataFrame([(1, None, None, "", 0)], SCHEMA)).count() == 0


def test_summaries_keep_all_frequent_keys():
    rng = np.random.default_rng(6)
    keys = (rng.zipf(1.3, 60_000) % 20_000).astype(np.uint32)
    summary = mining.Summary(len(keys) // 30 + 1)
    for part in np.array_split(keys, 25):
        summary.add(*np.unique(part, return_counts=True))
    values, counts = np.unique(keys, return_counts=True)
    assert 0 < summary.missed < 30 and len(summary.keys) <= summary.capacity
    assert {*values[counts >= 30].tolist()} <= {*summary.frequent(30).tolist()}


def test_each_frequent_run_is_spelled_out_once(spark, monkeypatch):
    """Made-up copies of a few texts in many blocks: what is frequent must not be written for every block."""
    passed = []
    monkeypatch.setattr(mining, "stored", lambda df, name, **_: passed.append((name, df.localCheckpoint())) or passed[-1][1])
    rows = [(i, "the old mill. by the old river", lang, "p", 1) for i in range(40) for lang in ("a-language1", "a-language2")]
    frequent, _ = mining.frequent_runs(spark.createDataFrame(rows, SCHEMA).repartition(4), least=30)
    found = {(r.lang, r.phrase): r.f for r in frequent.collect()}
    assert frequent.count() == len(found) == 2 * 13
    assert found["a-language1", "the old"] == found["a-language2", "the old"] == 80
    handed_back = dict(passed)["frequent-hashes"]
    assert handed_back.selectExpr("sum(length(keys)) div 8").first()[0] == 2 * 13


def test_spelled_in_portions(monkeypatch):
    monkeypatch.setattr(mining, "SPELLED_AT_ONCE", 2)
    data = np.frombuffer("je ne sais où ".encode(), np.uint8)
    got = mining.spelled(data, np.array([0, 3, 6, 0, 11]), np.array([2, 10, 10, 5, 14]))
    assert got.to_pylist() == ["je", "ne sais", "sais", "je ne", "où"] and got.num_chunks == 3


def test_no_task_ranks_all_phrases_of_a_language(spark):
    """Ranking starts within shares of a language, whatever the number of phrases returned."""
    plan = mining.collocations(spark.createDataFrame(_rows()[:20], SCHEMA), least=6)._jdf.queryExecution().optimizedPlan().toString()
    assert "share" in plan and plan.count("row_number()") == 2
