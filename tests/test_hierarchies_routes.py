"""Shortest ways, totals over hierarchies and record versions against plain Python on small rows."""

import itertools
import math
import random

import pyarrow.parquet as pq
import pytest

from tablecraft.operators.graph import descendant_totals, shortest_paths
from tablecraft.operators.ordered import record_versions
from tablecraft.plans import trips


def _all_shortest(edges):
    """Floyd-Warshall: {(from, to): (distance, direct)}."""
    roads = {}
    for a, b, km in edges:
        if None not in (a, b, km) and a != b and km >= 0:  # comparisons with NaN are false
            roads[a, b] = min(km, roads.get((a, b), math.inf))
    best, nodes = dict(roads), {n for road in roads for n in road}
    for via, a, b in itertools.product(nodes, nodes, nodes):
        if a != b and (a, via) in best and (via, b) in best:
            best[a, b] = min(best.get((a, b), math.inf), best[a, via] + best[via, b])
    return {pair: (pytest.approx(km), roads.get(pair)) for pair, km in best.items()}


def _found(df):
    rows = df.collect()
    assert len({r[:2] for r in rows}) == len(rows)
    return {tuple(r[:2]): tuple(r[2:]) for r in rows}


def test_shortest_paths(spark):
    rng = random.Random(1)
    edges = [(f"n{rng.randrange(14)}", f"n{rng.randrange(14)}", float(rng.randint(0, 50))) for _ in range(30)]
    edges += [(f"c{i}", f"c{i + 1}", 1.0) for i in range(12)] + [("c0", "c12", 100.0), ("c0", "c12", 90.0)]  # twelve hops beat the direct road
    edges += [("x", "y", math.nan), ("x", "y", -1.0), ("x", None, 1.0), (None, "y", 1.0), ("x", "y", None), ("Y", "y", 2.0), ("y", "y", 0.0)]
    df = spark.createDataFrame(edges, "a string, b string, km double")
    assert _found(shortest_paths(df, "a", "b", "km")) == _all_shortest(edges)
    assert shortest_paths(df.limit(0), "a", "b", "km").count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_city_routes(spark, request, folder):
    path = request.getfixturevalue(folder)
    table = pq.read_table(f"{path}/trips.parquet", columns=["origin", "destination", "distance_km"])
    assert _found(trips.city_shortest_routes(spark, path)) == _all_shortest(zip(*(c.to_pylist() for c in table.columns), strict=True))


def _below(parents, node):
    """All nodes below `node`, found by walking up from each of the others."""
    out = set()
    for start in parents:
        at, seen = parents[start], set()
        while at in parents and at not in seen:
            if at == node:
                out.add(start)
            seen.add(at)
            at = parents[at]
    return out - {node}


def test_descendant_totals(spark):
    rng = random.Random(2)
    parents = {i: rng.choice([None, 999, *range(max(1, i - 8), i)]) if i > 1 else None for i in range(1, 80)}
    parents |= {100: 100, 101: 100, 110: 111, 111: 110, 112: 111, 113: 112, 120: 121, 121: 122, 122: 120, 123: 120}  # loops of one, two and three
    parents |= {i: i - 1 if i > 200 else None for i in range(200, 240)}  # a chain of forty
    value = {n: rng.choice([None, 0, -5, 10**9, 7]) for n in parents}
    df = spark.createDataFrame([(n, p, 1, value[n]) for n, p in parents.items()], "n long, p long, people long, pay long").repartition(3)
    got = {r.n: (r.people, r.pay) for r in descendant_totals(df, "n", "p", ["people", "pay"]).collect()}
    assert got == {n: (len(b := _below(parents, n)), sum(value[m] or 0 for m in b)) for n in parents}
    assert descendant_totals(df.limit(0), "n", "p", ["people"]).count() == 0


def test_record_versions(spark):
    times = [f"2024-01-0{d} 00:00:00" for d in range(1, 8)]
    values = [("a", None), ("a", None), ("b", None), (None, None), (None, 1), ("a", None), ("a", None)]  # two repeats, one return
    rows = [(1, t, "s", *v) for t, v in zip(times, values, strict=True)] * 2  # every extract twice
    rows += [(1, times[6], "t", "A", None), (2, times[0], "s", None, None), (None, times[0], "s", "x", 1)]
    df = spark.createDataFrame(rows, "id long, at string, source string, name string, n int").selectExpr("id", "CAST(at AS timestamp_ntz) AS at", "source", "name", "n")
    got = record_versions(df, "id", ["at", "source"], ["name", "n"]).orderBy("id", "version_no").collect()
    days = [(r.id, r.version_no, r.name, r.n, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in got]
    assert days == [
        (None, 1, "x", 1, 1, None, True),
        (1, 1, "a", None, 1, 3, False), (1, 2, "b", None, 3, 4, False), (1, 3, None, None, 4, 5, False), (1, 4, None, 1, 5, 6, False),
        (1, 5, "a", None, 6, 7, False), (1, 6, "A", None, 7, None, True),
        (2, 1, None, None, 1, None, True),
    ]
