"""Vector links against brute force."""

import numpy as np
import pytest

from marquee.llm import lattice


def brute_force(rows, least):
    ids, label = [r[0] for r in rows], [r[2] for r in rows]
    unit = []
    for _, v, _ in rows:
        v = np.array([np.nan if x is None else x for x in v or [0.0]], dtype=np.float32).astype(float)
        norm = np.linalg.norm(v)
        unit.append(v / norm if np.isfinite(norm) and norm > 0 else None)
    n = len(rows)
    near = [[i != j and unit[i] is not None and unit[j] is not None and label[i] is not None and label[i] == label[j] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least for j in range(n)] for i in range(n)]
    group = list(ids)
    for _ in range(n):
        group = [min([group[i], *[group[j] for j in range(n) if near[i][j]]]) for i in range(n)]
    return sorted((ids[i], sum(near[i]), group[i]) for i in range(n))


@pytest.mark.parametrize("block", [2048, 5])
def test_links_and_groups(spark, monkeypatch, block):
    monkeypatch.setattr(lattice, "_BLOCK", block)
    rng = np.random.default_rng(block)
    rows = []
    for centre in rng.standard_normal((25, 32)):
        for _ in range(rng.integers(1, 12)):
            rows.append((len(rows), (centre + 0.12 * rng.standard_normal(32)).tolist(), int(rng.integers(0, 2))))
    rows += [(len(rows) + i, rows[0][1], 0) for i in range(4)]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    got = lattice.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), tables=12, scale=1.5).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == brute_force(rows, 0.93)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_pairs_just_close_enough_are_found(spark):
    rng, rows = np.random.default_rng(7), []
    for pair in range(1000):
        one, other = rng.standard_normal((2, 64))
        one /= np.linalg.norm(one)
        other -= one @ other * one
        near = 0.931 * one + np.sqrt(1 - 0.931**2) * other / np.linalg.norm(other)
        rows += [(2 * pair, one.tolist(), pair), (2 * pair + 1, near.tolist(), pair)]
    got = lattice.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert got.where("n_links = 1").count() > 0.96 * len(rows)


def test_nearest_lattice_point():
    rng = np.random.default_rng(0)
    points = 3 * rng.standard_normal((200, 8))
    found = lattice.nearest_e8(points)[0] / 2
    # no neighbour (the 240 shortest lattice vectors away) is nearer
    steps = []
    for i in range(8):
        for j in range(i):
            for a in (1, -1):
                for b in (1, -1):
                    steps.append(np.eye(8)[i] * a + np.eye(8)[j] * b)
    steps += [s for k in range(256) if (s := np.array([0.5 - (k >> i & 1) for i in range(8)])).sum() % 2 == 0]
    assert len(steps) == 240
    best = ((points - found) ** 2).sum(axis=1)
    for step in steps:
        assert (((points - found - step) ** 2).sum(axis=1) >= best - 1e-9).all()


def test_empty_table(spark):
    assert lattice.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
