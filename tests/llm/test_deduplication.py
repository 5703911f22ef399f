"""Near duplicates, repeated passages and benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from flowvigil.llm import components, decontaminate, jaccard_join, substring_dedup

SCHEMA = "doc_id long, text string, component_id string, starts int"  # two clashing names


def _texts() -> dict[int, str | None]:
    """Made-up documents: copies, near copies, shared passages, short, odd and long texts."""
    rng = random.Random(5)
    word = lambda: rng.choice(["alpha", "Beta", "gamma", "déjà", "x", "of", "the", "|", "omega", "日本"]) + str(rng.randrange(30))
    shared = [word() for _ in range(40)]
    texts: list = [None, "", "  \t\n", "one", "One", "a b c d", "a b c d", "a b c d e", "a b c d e f", "same " * 60, "same " * 70]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([9, 14, 40, 150, 400]))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(6)):
            near = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                near[rng.randrange(len(near))] = word()
            texts.append("\n".join(near) if rng.random() < 0.3 else " ".join(near))
    for _ in range(25):
        own = [word() for _ in range(rng.randrange(5, 60))]
        texts.append(" ".join(own[:5] + shared + own[5:]))
    texts.append(" ".join(word() for _ in range(6000)))
    rng.shuffle(texts)
    return dict(enumerate(texts))


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA).repartition(3)


def _groups(texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for k in range(i):
            if sets[i] and 100 * len(sets[i] & sets[k]) >= 75 * len(sets[i] | sets[k]):
                a, b = find(i), find(k)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("common", [50, 2])
def test_near_duplicate_groups(spark, monkeypatch, common):
    monkeypatch.setattr(jaccard_join, "COMMON", common)
    texts = _texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(_frame(spark, texts)).collect()}
    assert got == _groups(texts)


def test_sets_that_share_many_entries_form_a_pair_once(spark):
    """Made-up index: 20 sets of one component and 20 others; each misses some of 90 entries."""
    entries = [(e, k, k if k > 20 else 0, True) for k in range(1, 41) for e in range(90) if (e * 7 + k * k) % 11]
    entries = spark.createDataFrame(entries, "entry long, key long, component long, asks boolean")
    sets = spark.createDataFrame([(k, 100, [0] * 16) for k in range(1, 41)], "key long, n long, sketch array<long>")
    met = [tuple(r) for r in jaccard_join._meetings(entries, sets).collect()]
    assert sorted(met) == [(a, b) for a in range(1, 41) for b in range(max(a, 20) + 1, 41)]


def test_copies_without_an_id_break_no_links(spark):
    words = [f"w{k}" for k in range(100)]
    copy, near = " ".join(words), " ".join([*words[:-1], "other"])
    rows = [(None, copy), (5, copy), (6, copy), (7, near), (None, "a text of its own without an id"), (8, "something else")]
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(None, 5), (5, 5), (6, 5), (7, 5), (None, None), (8, 8)}


def test_one_of_each_group_stays_with_all_columns(spark):
    rows = _frame(spark, {4: "a b c d e f", 2: "a b c d e f", 3: None, 9: "z"})
    kept = jaccard_join.keep_one_of_each_group(rows)
    assert kept.columns == rows.columns and {r.doc_id for r in kept.collect()} == {2, 3, 9}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 60), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}


def test_component_rounds_shuffle_three_times_at_most(spark, monkeypatch, capsys):
    store, shuffles = components.stored, []

    def counted(df, name):
        df.explain()
        shuffles.append(capsys.readouterr().out.count("Exchange "))
        return store(df, name)

    monkeypatch.setattr(components, "stored", counted)
    path = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
    found = components.connected_components(path).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(21)]
    assert len(shuffles) > 2 and max(shuffles) <= 3


def _without_repeats(texts):
    first, out = {}, {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        windows = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, w in enumerate(windows) if first.get(w, i) < i for j in range(13)}
        for w in windows:
            first.setdefault(w, i)
        kept = [w for k, w in enumerate(words) if k not in gone]
        out[i] = (len(words), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest())
    return out


@pytest.mark.parametrize("common", [2000, 2])
def test_repeated_passages(spark, monkeypatch, common):
    monkeypatch.setattr(substring_dedup, "COMMON", common)
    texts = _texts()
    got = {r.doc_id: tuple(r)[1:] for r in substring_dedup.removed_passages(_frame(spark, texts)).collect()}
    assert got == _without_repeats(texts)


def test_cutting_passages_keeps_other_texts_as_they_are(spark):
    passage = " ".join(f"p{k}" for k in range(13))
    rows = _frame(spark, {1: passage + "\nend", 2: "new " + passage + "  more", 3: passage, 4: None, 5: "", 6: "a\tb"})
    rows = rows.withColumns({c: rows.starts for c in ("_repeated", "repeated", "_left", "rest", "_rest")})
    left = substring_dedup.drop_repeated_passages(rows)
    assert left.columns == rows.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: passage + "\nend", 2: "new more", 4: None, 5: "", 6: "a\tb"}


@pytest.mark.parametrize("items_per_pass", [50_000, 3])
def test_benchmark_passages(spark, monkeypatch, items_per_pass):
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", items_per_pass)
    texts = _texts()
    rng = random.Random(1)
    long = [t for t in texts.values() if t and len(t.split()) > 30]
    items = [(k, " ".join(rng.choice(long).split()[3 : 3 + rng.choice([2, 10, 12, 25])]).upper()) for k in range(12)]
    items += [(12, None), (13, " . "), (14, "x, y"), (15, items[0][1]), (100, "never seen " * 9)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, text in texts.items():
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            own = split(passage)
            for a in range(max(len(own) - 10, 0) + 1) if own else ():
                window = own[a : a + 10]
                for b in range(len(words) - len(window) + 1):
                    if words[b : b + len(window)] == window:
                        hit |= set(range(b, b + len(window)))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want[i] = (len(words), len(hit), len(found), digest, bool(hit))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(_frame(spark, texts), benchmark).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == want
    kept = decontaminate.drop_contaminated(_frame(spark, texts), benchmark).collect()
    assert {r.doc_id for r in kept} == {i for i, w in want.items() if not w[4]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert jaccard_join.near_duplicates(none).count() == 0
    assert substring_dedup.removed_passages(none).count() == 0
    assert decontaminate.contamination(none, items).count() == 0
    assert decontaminate.contamination(_frame(spark, {1: "a b"}), items).first().n_hit == 0
