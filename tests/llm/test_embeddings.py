"""Embedding operators against plain numpy versions; all vectors are made up for the tests."""

import numpy as np
import pytest

from tickerlake.llm import embedding_neighbours, whitening

VECTORS = "vec_id long, embedding array<float>, label string, id long, cell int"


def near(random, base, cosine):
    aside = random.standard_normal(len(base))
    aside -= aside @ base / (base @ base) * base
    return cosine * base / np.linalg.norm(base) + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside)


@pytest.fixture(scope="module")
def rows():
    """A large group of near copies, a loose one around the limit, equal vectors, lone ones, and odd rows."""
    random = np.random.default_rng(8)
    tight, loose = random.standard_normal(24), random.standard_normal(24)
    vectors = [near(random, tight, 0.995) for _ in range(400)] + [near(random, tight, 0.95) for _ in range(40)]
    vectors += [near(random, loose, 0.965) * (1 + i) for i in range(60)] + [loose] * 30 + list(random.standard_normal((300, 24)))
    made = [(i, v.astype(np.float32).tolist(), "ab"[i % 5 == 0]) for i, v in enumerate(vectors)]
    bad = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    made += [(1000 + i, v, "a") for i, v in enumerate(bad)] + [(2000, tight.tolist(), None), (2001, tight.tolist(), None)]
    return [(*r, 7, 7) for r in made]


def components(linked, ids):
    low = ids.copy()
    while True:
        lower = np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lower == low).all():
            return low
        low = lower


def test_embedding_links_equal_brute_force(spark, rows):
    got = {r["vec_id"]: r for r in embedding_neighbours.near_duplicate_embeddings(spark.createDataFrame(rows, VECTORS), recall=0.999).collect()}
    assert len(got) == len(rows)
    want = {r[0]: (0, r[0]) for r in rows}
    for label in "ab":
        ids = np.array([r[0] for r in rows if r[0] < 1000 and r[2] == label])
        unit = np.array([rows[i][1] for i in ids], dtype=np.float64)
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        linked = unit @ unit.T >= 0.93
        want |= {i: (n - 1, c) for i, n, c in zip(ids.tolist(), linked.sum(axis=1).tolist(), components(linked, ids).tolist())}
    assert {i: r["component_id"] for i, r in got.items()} == {i: c for i, (_, c) in want.items()}
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())
    assert all(got[i]["n_links"] <= n for i, (n, _) in want.items())
    assert sum(r["n_links"] for r in got.values()) >= 0.999 * sum(n for n, _ in want.values())
    assert 0 < sum(got[i]["n_links"] == 0 for i in range(830)) < 830


def test_the_grid_finds_the_wanted_share_of_neighbours_at_the_limit():
    random = np.random.default_rng(2)
    sample = random.standard_normal((4000, 32))
    sample /= np.linalg.norm(sample, axis=1)[:, None]
    grid = embedding_neighbours.fitted_grid(sample[:2000], 12, 0.93, 0.95)
    others = np.array([near(random, v, 0.93) for v in sample[2000:]])
    met = 0
    home, row, cell = grid.visits(sample[2000:])
    other_home, other_row, other_cell = grid.visits(others)
    visits, other_visits = set(zip(row, cell)), set(zip(other_row, other_cell))
    for i in range(2000):
        met += home[i] == other_home[i] or (i, other_home[i]) in visits or (i, home[i]) in other_visits
    assert met >= 0.92 * 2000 and len(row) < 0.25 * 2000 * 144


def test_empty_and_repeated_embeddings(spark, rows):
    docs = spark.createDataFrame(rows, VECTORS)
    assert embedding_neighbours.near_duplicate_embeddings(docs.limit(0)).count() == 0
    few = spark.createDataFrame([rows[-12], rows[-12], (None, *rows[-12][1:]), (None, None, "a", 1, 1)], VECTORS)
    got = embedding_neighbours.near_duplicate_embeddings(few).collect()
    assert sorted((r["n_links"], r["component_id"] or -1) for r in got) == [(0, -1), (2, rows[-12][0]), (2, rows[-12][0]), (2, rows[-12][0])]


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_equals_numpy(spark, weigh_copies):
    random = np.random.default_rng(4)
    vectors = random.integers(-3, 4, (300, 5)) @ np.array([[3, 1, 0, 0, 0], [0, 1, 2, 0, 0], [0, 0, 1, 0, 0], [0, 0, 0, 5, 0], [0, 0, 0, 0, 1]]) + 1_000_000
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(900, None, 1), (901, [1, None, 1, 1, 1], 1), (902, [], 1)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>, n long"), "x", components=4, weigh_copies=weigh_copies).collect()
    got = {r["row"]["vec_id"]: r for r in got}
    fit = vectors if weigh_copies else np.unique(vectors, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, turn = np.linalg.eigh(np.cov((fit * n - total) / n, rowvar=False, bias=True))
    want = ((vectors * n - total) / n) @ turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    white = np.array([got[i]["whitened"] for i in range(300)])
    assert sorted(got) == list(range(300)) and np.abs(white * np.sign((white * want).sum(axis=0)) - want).max() < 1e-9
    assert [got[i]["deviation"] for i in range(300)] == ((vectors * n - total) ** 2).sum(axis=1).tolist()
    assert got[0]["n"] == n and got[0]["identity_error"] < 1e-9 and got[0]["explained"] == pytest.approx((values[::-1] / values.sum())[:4])


def test_whitening_of_equal_vectors_and_of_none(spark):
    docs = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, x array<long>")
    assert [(r["whitened"], r["deviation"]) for r in whitening.whiten(docs, "x").collect()] == [([], 0), ([], 0)]
    assert whitening.whiten(docs.limit(0), "x").count() == 0
    with pytest.raises(ValueError, match="between 1 and 2 entries"):
        whitening.whiten(docs.union(spark.createDataFrame([(3, [5])], docs.schema)), "x")
