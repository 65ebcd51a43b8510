"""Vector links and clusters against plain versions of their rules, on made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from civicflow.llm import vector_clusters, vector_links

SCHEMA = "vec_id long, embedding array<float>, label int, first string, cluster string, h1 string"
rng = np.random.default_rng(11)
BASE = rng.normal(size=(12, 64))
BASE /= np.linalg.norm(BASE, axis=1)[:, None]


def near(vector, spread):
    moved = vector + rng.normal(size=64) * spread
    return moved / np.linalg.norm(moved)


def made_up():
    found = [(near(BASE[i % 12], (0.012, 0.018, 0.025)[i % 3]), i % 2) for i in range(240)]
    chain = [BASE[0] * math.cos(t) + BASE[1] * math.sin(t) for t in np.arange(0, 1.2, 0.15)]  # each near the next only
    found += [(v, 5) for v in chain] + [(BASE[3], 1)] * 30 + [(2 * BASE[3], 1), (-BASE[3], 1), (BASE[3], None)]
    rows = [(1000 - i, [float(np.float32(x)) for x in v], label) for i, (v, label) in enumerate(found)]
    own = rows[0][1]
    odd = [None, [], [0.0] * 64, [None] + own[1:], [float("nan")] + own[1:], [float("inf")] + own[1:], own[:63], own + [1.0], [3e38] * 64]
    rows += [(i, v, 1) for i, v in enumerate(odd)] + [(None, own, 0)]
    return [(*row, "a", None, "b") for row in rows]


ROWS = made_up()


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def plain_links(rows, least=0.98):
    """Every pair, one by one."""
    usable = [(i, np.array(v, float), label) for i, v, label, *_ in rows
              if i is not None and label is not None and v and None not in v and all(map(math.isfinite, v)) and any(v)]
    links = {row[0]: [] for row in rows}
    for a, x, label in usable:
        for b, y, label2 in usable:
            if a != b and label == label2 and len(x) == len(y) and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= least:
                links[a].append(b)
    lowest = {}
    for start in sorted(i for i in links if i is not None):
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in lowest:
                lowest[at] = start
                todo += links[at]
    return {(i, len(links[i]), lowest.get(i), i is None or lowest[i] == i) for i in links}


@pytest.mark.parametrize("strip", [1 << 15, 40])
def test_links_equal_those_of_all_pairs(vectors, monkeypatch, strip):
    monkeypatch.setattr(vector_links, "STRIP", strip)
    found = vector_links.link_vectors(vectors)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(ROWS)
    assert set(rows) == plain_links(ROWS)


def test_error_bounds_hold():
    for dims in (2, 64, 900):
        for draw, slack in ((rng.normal, 0.05), (lambda size: rng.standard_t(2, size=size), 1)):  # the latter with outliers
            a, b = (vector_links.unit(draw(size=(300, dims))) for _ in range(2))
            b[:100] = vector_links.unit(a[:100] + rng.normal(size=(100, dims)) * 0.001)
            bound = vector_links.highest_cosines(vector_links.quantised(a), vector_links.quantised(b))
            assert (bound >= a @ b.T).all()
            assert (bound - a @ b.T).max() < slack


@pytest.mark.parametrize("side", [7, 1024])
def test_a_tile_is_computed_in_parts(monkeypatch, side):
    monkeypatch.setattr(vector_links, "SIDE", side)
    vectors = vector_links.unit(np.array([near(BASE[i % 3], 0.01) for i in range(50)]))
    linked = vectors @ vectors.T >= 0.98
    copies = rng.integers(1, 5, 50)
    count, root = vector_links.tile_links(vectors, copies, np.zeros(50, bool), 0.98)
    assert (count == linked @ copies - copies).all()
    assert root.tolist() == [i % 3 for i in range(50)]
    second = np.arange(50) >= 30
    count, _ = vector_links.tile_links(vectors, copies, second, 0.98)
    assert (count == (linked & (second[:, None] != second)) @ copies).all()


def test_groups_of_pairs():
    root = vector_links.joined(np.arange(10), np.array([9, 1, 3, 5, 7]), np.array([8, 2, 1, 7, 9]))
    assert root.tolist() == [0, 1, 1, 1, 4, 5, 6, 5, 5, 5]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_links.link_vectors(none).count() == 0
    assert vector_clusters.cluster_vectors(none).count() == 0


def plain_clusters(rows, clusters=16, rounds=3):
    """The same rules on lists of Python integers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows if v and len(v) == 64 and None not in v and all(abs(x) < 1 << 20 for x in v)]
    digest = lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest()
    centroids = [v for i, v in sorted(kept, key=lambda row: "~" if row[0] is None else digest(row[0]))[:clusters]]
    away = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    assign = lambda: [min((away(v, c), k) for k, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, at) in zip(kept, found) if at == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    found = assign()
    inertia = [sum(d for d, at in found if at == k) for k in range(len(centroids))]
    spelled = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((str(i), k, d, inertia[k], sum(inertia), spelled[k]) for (i, _), (d, k) in zip(kept, found))


@pytest.mark.parametrize("count", [len(ROWS), 9])
def test_clusters_equal_plain_arithmetic(spark, count):
    found = vector_clusters.cluster_vectors(spark.createDataFrame(ROWS[-count:] + ROWS[:9 if count == 9 else 0], SCHEMA).repartition(3))
    rows = ROWS[-count:] + ROWS[:9 if count == 9 else 0]
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted((str(row[0]), *row[1:]) for row in found.collect()) == plain_clusters(rows)


def test_subvector_codes_lose_nothing():
    values = rng.integers(-70, 70, size=(500, 7))
    codes, subvectors, sizes = vector_clusters.encode(values)
    own = np.split(subvectors, np.cumsum(sizes)[:-1])
    assert (np.hstack([part[code] for part, code in zip(own, codes)])[:, :7] == values).all()
    centroids = rng.integers(-70, 70, size=(3, 7))
    assert (vector_clusters.distances(codes, subvectors, sizes, centroids) == ((values[:, None] - centroids) ** 2).sum(-1)).all()
