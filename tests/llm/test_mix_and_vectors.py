"""Source mixing and vector search."""

from __future__ import annotations

import numpy as np
import pytest

from flowvigil.llm import source_mix, vector_search


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 5.0, "b": 3.0, "c": 1.5, "": 0.5},
        {"a": 0.2} | {f"s{k}": 0.8 / 19 for k in range(19)},
        {"a": 0.5} | {f"s{k}": 0.1 + k % 7 / 50 for k in range(9)},
    ],
)
def test_every_source_stays_within_one_block_of_its_weight(spark, weights):
    sizes = spark.createDataFrame([(s, int(4000 * w / sum(weights.values()))) for s, w in weights.items()], "source string, chars long")
    whole = source_mix.source_weights(sizes, weights, 100)
    frames = source_mix.schedule(whole, 10, 100).orderBy("slot").collect()
    assert [r.slot for r in frames[:390]] == list(range(390))
    placed = dict.fromkeys(weights, 0)
    for r in frames[:390]:
        assert r.nth == placed[r.source]
        placed[r.source] += 1
        for source, weight in weights.items():
            assert abs(placed[source] - (r.slot + 1) * weight / sum(weights.values())) < 1 + 1e-6


def _sizes(spark, weights, blocks):
    total = sum(weights.values())
    return spark.createDataFrame([(s, int(10 * blocks * w / total)) for s, w in weights.items()], "source string, chars long")


def test_many_sources_equal_a_plain_schedule(spark):
    weights = {f"s{k:03d}": 1.0 + k * k % 37 for k in range(199)} | {"large": 3000.0}
    whole = source_mix.source_weights(_sizes(spark, weights, 1500), weights, 500)
    of = sorted((r.source, r.weight) for r in whole.collect())
    total, done, want = sum(w for _, w in of), [0] * len(of), []
    for slot in range(1400):
        released = [i for i, (_, w) in enumerate(of) if done[i] * total // w <= slot]
        first = min(released, key=lambda i: (-(-(done[i] + 1) * total // of[i][1]), i))
        want.append((slot, of[first][0], done[first]))
        done[first] += 1
    got = source_mix.schedule(whole, 10, 500).where("slot < 1400").collect()
    assert sorted((r.slot, r.source, r.nth) for r in got) == want


def test_groups_of_small_sources_stay_within_two_blocks(spark):
    weights = {f"s{k:02d}": 1.0 + k % 5 for k in range(70)} | {"large": 150.0, "group 0 1": 2.0}
    whole = source_mix.source_weights(_sizes(spark, weights, 1000), weights, 100)
    got = source_mix.schedule(whole, 10, 100, together=6).orderBy("slot").collect()
    assert len({r.slot for r in got}) == len(got)
    blocks = {r.source: r.chars // 10 + 1 for r in whole.collect()}
    placed = dict.fromkeys(weights, 0)
    for r in got:
        assert r.nth == placed[r.source]
        placed[r.source] += 1
        for source, weight in weights.items():
            due = (r.slot + 1) * weight / sum(weights.values())
            assert placed[source] == blocks[source] or abs(placed[source] - due) < 2
    assert placed == blocks


def test_weights_are_taken_as_given(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1_000_000), ("c", 9_000_000), ("d", 1)], "source string, chars long")
    shares = lambda given: {r.source: r.weight / source_mix.WHOLE for r in source_mix.source_weights(sizes, given, 1000).collect()}
    assert shares({"a": 3, "b": 1, "c": 2, "d": 2}) == {"a": 0.375, "b": 0.125, "c": 0.25, "d": 0.25}
    some = shares({"a": 0.5, "b": 0.25})
    assert some["a"] == pytest.approx(2 * some["b"], rel=1e-6) and 0 < some["d"] < some["c"]
    assert min(shares(None).values()) >= 0.00049
    assert shares({"a": 1, "b": 1e-12, "c": 1, "d": 1})["b"] == source_mix.LEAST_SHARE
    with pytest.raises(ValueError, match="positive"):
        source_mix.source_weights(sizes, {"a": 0.0}, 1000)


def test_all_rows_are_mixed_once(spark):
    rows = [(i, None if i % 50 == 0 else "w" * (i % 40), "big" if i % 3 else f"s{i % 7}", i) for i in range(900)]
    rows += [(1000, "x" * 5000, None, 0), (1001, "", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, block int")
    mixed = source_mix.mix_sources(docs, block_chars=100, slots=50).toPandas()
    assert sorted(mixed.doc_id) == sorted(r[0] for r in rows)
    again = source_mix.mix_sources(docs.repartition(7), block_chars=100, slots=50).toPandas()
    assert mixed.set_index("doc_id").mix_slot.to_dict() == again.set_index("doc_id").mix_slot.to_dict()
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def _brute(ids, vectors, queries, k):
    out = {}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in queries:
        score = units @ units[ids == q][0]
        order = [i for i in np.lexsort((ids, -score.round(12))) if ids[i] != q][:k]
        out[q] = ids[order].tolist()
    return out


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24))
    vectors[2000:2400] = vectors[2000]  # many copies: ties go to the smaller ids
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(9000, None, 0), (9050, [0.0] * 24, 0), (9100, [float("nan")] + [1.0] * 23, 0), (9150, [None] + [1.0] * 23, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    got = vector_search.nearest_neighbours(table, table.where("vec_id % 50 = 0")).toPandas()
    want = _brute(np.arange(3000), vectors, range(0, 3000, 50), 5)
    found = {q: g.sort_values("rank").vec_id.tolist() for q, g in got.groupby("query_id")}
    assert found.keys() == want.keys() and all(len(f) == 5 for f in found.values())
    assert np.mean([len({*found[q]} & {*want[q]}) / 5 for q in want]) >= 0.9
    for q in range(2000, 2400, 50):
        assert found[q] == want[q]
    exact = lambda a, b: vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b])
    assert all(r.score == pytest.approx(exact(r.query_id, r.vec_id), abs=1e-12) for r in got.itertuples())


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (3, [1.0, 1.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    got = vector_search.nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 2), (2, 3)]
    assert vector_search.nearest_neighbours(table.limit(0), table).count() == 0
