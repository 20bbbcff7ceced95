"""Codes and whitening of vectors, against brute force."""

import numpy as np
import pytest

from registrar.llm import part_codes, vector_links, whitening

ODD = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (None, [1.0] * 8), (903, [float("inf")] * 8), (904, [1.0]), (905, [])]


def _table(spark, rows):
    return spark.createDataFrame(rows, "id long, vector array<double>").repartition(3)


def _random_rows(count, size=8):
    draw = np.random.default_rng(8)
    rows = [(i, draw.normal(size=size).tolist()) for i in range(count)]
    return rows + [(count + i, rows[3][1]) for i in range(20)]


@pytest.mark.parametrize("count, size, spread", [(3000, 4, 32), (1, 4, 5), (500, 3, 1), (40, 2, 0)])
def test_balls_give_every_point_its_nearest_entry(count, size, spread):
    draw = np.random.default_rng(2)
    points = np.floor(draw.normal(size=(count, size)) * spread).astype(np.int64)
    entries = np.concatenate([points[:20], points[:5]])
    tree = part_codes.grow_tree(points)
    code, number, total = part_codes.assign(tree, entries)
    wanted = ((points[tree.order][:, None] - entries) ** 2).sum(2).argmin(1)
    assert code.tolist() == wanted.tolist()
    assert number.tolist() == np.bincount(wanted, minlength=len(entries)).tolist()
    assert all((total[e] == points[tree.order][wanted == e].sum(0)).all() for e in range(len(entries)))


def test_vector_codes_equal_plain_rounds_of_means(spark):
    rows = _random_rows(300)
    found, books = part_codes.compress_vectors(_table(spark, rows + ODD), parts=4, entries=16, rounds=2, scale=64)
    whole = np.floor(np.array([v for _, v in rows]) * 64).astype(int).reshape(len(rows), 4, 2)
    wanted = whole[:16].transpose(1, 0, 2).copy()
    nearest = lambda part: ((whole[:, part, None] - wanted[part]) ** 2).sum(2).argmin(1)
    for _ in range(2):
        for part in range(4):
            code = nearest(part)
            for entry in set(code.tolist()):
                own = whole[code == entry, part]
                wanted[part, entry] = own.sum(0) // len(own)
    assert (books == wanted).all()
    codes = np.array([nearest(part) for part in range(4)]).T
    errors = [int(sum(((whole[i, p] - wanted[p, codes[i, p]]) ** 2).sum() for p in range(4))) for i in range(len(rows))]
    got = {r.id: (list(r.code), r.error) for r in found.collect()}
    assert got == {i: (codes[i].tolist(), errors[i]) for i in range(len(rows))}


def test_vector_codes_without_usable_rows(spark):
    found, books = part_codes.compress_vectors(_table(spark, ODD[:3]), parts=4)
    assert found.count() == 0 and books.size == 0


@pytest.mark.parametrize("kind", ["random", "low rank", "equal values", "graded", "zero inside", "nothing"])
def test_directions_equal_a_singular_value_decomposition(kind):
    draw = np.random.default_rng(5)
    square = {
        "random": np.linalg.qr(draw.normal(size=(500, 32)), mode="r"),
        "low rank": np.vstack([draw.normal(size=(7, 20)), np.zeros((13, 20))]),
        "equal values": np.linalg.qr(draw.normal(size=(12, 12)))[0] * 3,
        "graded": np.linalg.qr(draw.normal(size=(50, 8)) * np.logspace(0, -9, 8), mode="r"),
        "zero inside": np.diag(np.abs(np.arange(-10, 11.0))) + np.diag(np.ones(20), 1),
        "nothing": np.zeros((4, 4)),
    }[kind]
    squares, directions = whitening.principal_directions(square)
    values = np.linalg.svd(square, compute_uv=False)
    assert np.allclose(np.sqrt(squares), values, rtol=1e-12, atol=1e-14 * max(values[0], 1))
    assert np.abs(directions.T @ directions - np.eye(len(square))).max() < 1e-9
    turned = square @ directions
    assert np.abs(turned.T @ turned - np.diag(squares)).max() <= 1e-9 * max(squares[0], 1)


def test_whitened_vectors_have_unit_covariance(spark):
    rows = _random_rows(200)
    found = whitening.whiten_vectors(_table(spark, rows + ODD), components=5).collect()
    whole = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    n, off = len(rows), whole - whole.mean(0)
    values, vectors = np.linalg.eigh(off.T @ off / n)
    assert len(found) == 5 * n and {r.n for r in found} == {n}
    got = np.zeros((n, 5))
    for r in found:
        got[r.id, r.component - 1] = r.whitened
        assert int(r.deviation) == int(((n * whole[r.id] - whole.sum(0)) ** 2).sum())
        assert abs(r.explained / (values[-r.component] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9
    wanted = off @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.abs(np.abs(got) - np.abs(wanted)).max() < 1e-8


def test_whitening_leaves_out_directions_without_variance(spark):
    assert whitening.whiten_vectors(_table(spark, [(i, [1.0, 2.0]) for i in range(5)])).count() == 0
    assert whitening.whiten_vectors(_table(spark, ODD[:3])).count() == 0
    line = whitening.whiten_vectors(_table(spark, [(i, [float(i), 2.0, -i * 3e35]) for i in range(5)])).collect()
    assert len(line) == 10 and {r.component for r in line} == {1, 2}


def _linked_groups(vectors, least):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= least
    label = np.arange(len(vectors))
    while (label != (label := np.where(near, label, len(label)).min(1))).any():
        pass
    return near.sum(1) - 1, label


def _clustered(draw, singles, size):
    """Single vectors, near copies of some at many distances, and one large tight group."""
    vectors = draw.normal(size=(singles, size))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    spread = draw.uniform(0.01, 0.6, (singles, 1)) / np.sqrt(size)
    near = vectors[draw.integers(0, singles // 4, singles)] + spread * draw.normal(size=vectors.shape)
    tight = vectors[0] + 0.02 / np.sqrt(size) * draw.normal(size=(singles // 2, size))
    return draw.permutation(np.concatenate([vectors, near, tight, tight[:50], 3 * vectors[:9]]))


def test_links_equal_all_pairs(spark, monkeypatch):
    vectors = _clustered(np.random.default_rng(9), 400, 16)
    found = vector_links.link_vectors(_table(spark, [*enumerate(vectors.tolist()), (5000, [0.0] * 16)]), 0.9, recall=1 - 1e-9)
    number, label = _linked_groups(vectors, 0.9)
    rows = {r.id: (r.n_links, r.component_id) for r in found.collect()}
    assert rows.pop(5000) == (0, 5000)
    assert rows == {i: (number[i], label[i]) for i in range(len(vectors))}


def test_links_over_many_cells_and_shares(spark, monkeypatch):
    vectors = _clustered(np.random.default_rng(10), 600, 16)
    monkeypatch.setattr(vector_links, "CELL_ROWS", 60)
    found = vector_links.link_vectors(_table(spark, list(enumerate(vectors.tolist()))), 0.9, recall=0.99)
    number, _ = _linked_groups(vectors, 0.9)
    links = np.zeros(len(vectors), int)
    for r in found.collect():
        links[r.id] = r.n_links
    assert (links <= number).all() and links.sum() >= 0.99 * number.sum()
    assert links[number > 0].astype(bool).mean() > 0.98


def test_links_of_odd_rows(spark):
    rows = {(r.id, r.n_links, r.component_id) for r in vector_links.link_vectors(_table(spark, [(1, [1.0] * 8), (2, [2.0] * 8), *ODD])).collect()}
    assert rows == {(1, 1, 1), (2, 1, 1), (None, 0, None), *((i, 0, i) for i in range(900, 906))}
    assert {tuple(r) for r in vector_links.link_vectors(_table(spark, ODD[:2])).collect()} == {(900, 0, 900), (901, 0, 901)}
