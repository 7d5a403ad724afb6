"""Text, nested, graph, ordered-scan and sketch operators on small hand-made inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tablecraft.functions.columns import ratio_half_up, round_half_up
from tablecraft.functions.dates import parse_date_formats
from tablecraft.operators import graph, nested, ordered, sketches
from tablecraft.operators import text as tx
from tablecraft.plans.products import reverse_words_py


def rows(df, *cols):
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=repr)


def test_mask_contacts_short_local_parts(spark):
    # made-up contact details for the test
    df = spark.createDataFrame(
        [(1, "a@x.io", "1234567890"), (2, "ab@x.io", "123"), (3, "abcdef@x@y", None), (4, "no-at", "12-345"), (5, None, None)],
        "id int, email string, phone string",
    )
    out = rows(tx.mask_contacts(df, "email", "phone"), "id", "masked_email", "masked_phone")
    assert out == [
        (1, "a**********@x.io".replace("@", "**@", 1), "12*****890"),
        (2, "a***********b@x.io", "12*****123"),
        (3, "a**********ef@x@y", None),
        (4, None, "12*****345"),
        (5, None, None),
    ]


def test_reverse_words_keeps_spaces_and_unicode(spark):
    names = ["hello  world", " élan vital ", "single", "", None, "日本 語"]
    df = spark.createDataFrame([(n,) for n in names], "t string")
    got = [r[0] for r in tx.reverse_words(df, "t", "r").select("r").collect()]
    assert got == [None if n is None else reverse_words_py(n) for n in names]
    udf = [r[0] for r in tx.apply_scalar_udf(df, "t", reverse_words_py, out="r").select("r").collect()]
    assert udf == got


def test_char_frequency(spark):
    df = spark.createDataFrame([("banana",), ("Aa a",), (None,), ("",), ("é😀é",)], "t string")
    assert [r[0] for r in tx.char_frequency(df, "t", "c").select("c").collect()] == ["a3b1n2", " 1A1a2", None, "", "é2😀1"]


def test_pattern_flags(spark):
    df = spark.createDataFrame([("ATGGGTAA",), ("CATAT",), (None,)], "s string")
    out = tx.pattern_flags(df, "s", {"start": ("prefix", ["ATG"]), "stop": ("suffix", ["TAA", "TGA"]), "g": ("contains", ["GGG"])})
    assert [tuple(r) for r in out.collect()] == [("ATGGGTAA", 1, 1, 1), ("CATAT", 0, 0, 0), (None, 0, 0, 0)]


def test_parse_log_fields(spark):
    msgs = [
        'boom, client: 1.2.3.4, server: a.example, request: "GET /x?a=1, b HTTP/1.1", host: "a.example"',
        'limiting, excess: 2.5 by zone "z", client: 9.9.9.9,\n server: b.example, upstream: "http://u"',
        'just text',
    ]
    df = spark.createDataFrame([(i, m) for i, m in enumerate(msgs)], "id int, m string")
    out = {r["id"]: r for r in tx.parse_log_fields(df, "m").collect()}
    assert out[0]["message"] == "boom" and out[0]["client"] == "1.2.3.4" and out[0]["server"] == "a.example"
    assert out[0]["request"] == "GET /x?a=1" and out[0]["host"] == "a.example"
    assert out[1]["excess"] == "2.5 by zone z" and out[1]["server"] == "b.example" and out[1]["host"] is None
    assert out[2]["message"] == "just text" and out[2]["client"] is None


def test_split_records_pads_short_tail(spark):
    df = spark.createDataFrame([("c", "1|a|x|y|z|2|b||"), ("d", "")], "city string, packed string")
    out = rows(tx.split_records(df, "packed", ["i", "n", "e", "p", "q"]))
    assert out == [("c", 0, "1", "a", "x", "y", "z"), ("c", 1, "2", "b", "", "", None), ("d", 0, "", None, None, None, None)]


def test_columns_to_rows(spark):
    df = spark.createDataFrame([(1, "a,b", "x-y", None)], "id int, n string, b string, c string")
    assert rows(tx.columns_to_rows(df, ["id"], ["n", "b", "c"])) == [(1, 0, "a,b"), (1, 1, "x-y"), (1, 2, None)]


def test_flatten_and_nest(spark):
    schema = "id int, r struct<likes:int>, m array<struct<id:int, name:string>>"
    df = spark.createDataFrame([(1, (3,), [(10, "a"), (11, None)]), (2, None, []), (3, (1,), None)], schema)
    flat = nested.flatten_nested(df)
    assert flat.columns == ["id", "r_likes", "m_id", "m_name"]
    assert rows(flat) == [(1, 3, 10, "a"), (1, 3, 11, None)]
    assert nested.flatten_nested(df, outer=True).count() == 4
    packed = nested.nest_columns(df.select("id", F.lit("x").alias("a"), F.lit(None).cast("double").alias("b")),
                                 {"s": ["a"]}, {"arr": ["a", "b"]}, ["id"])
    assert packed.columns == ["id", "s", "arr"] and packed.count() == 3


def test_chain_top_cycles_and_missing_managers(spark):
    df = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7)], "e long, m long"
    )
    out = rows(graph.chain_top(df, "e", "m"))
    assert out == [(1, 1, 0), (2, 1, 1), (3, 1, 2), (4, 1, 3), (5, 99, 1), (6, 99, 2), (7, None, None), (8, None, None), (9, None, None)]


def test_connected_components_matches_brute_force(spark):
    random.seed(2)
    edges = [(f"c{random.randint(0, 30):02d}", f"c{random.randint(0, 30):02d}") for _ in range(25)]
    df = spark.createDataFrame(edges, "a string, b string")
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    want = {}
    for start in adj:
        seen, stack = {start}, [start]
        while stack:
            for n in adj[stack.pop()]:
                if n not in seen:
                    seen.add(n)
                    stack.append(n)
        want[start] = min(seen)
    got = dict(tuple(r) for r in graph.connected_components(df, "a", "b", "city", "component").collect())
    assert got == want


def test_row_positions_with_skewed_key(spark):
    data = [(0 if i % 3 else i, i) for i in range(3000)]
    df = spark.createDataFrame(data, "k int, v int").repartition(5)
    got = rows(ordered.row_positions(df, ["k", "v"], "p", num_partitions=6), "p", "k", "v")
    want = sorted(((p, k, v) for p, (k, v) in enumerate(sorted(data))), key=repr)
    assert got == want


def _brute_sessions(events, gap_s):
    out = {}
    last = {}
    count = {}
    for key, ts, eid in sorted(events):
        if key not in last or (ts - last[key]).total_seconds() > gap_s:
            count[key] = count.get(key, 0) + 1
        last[key] = ts
        out[eid] = count[key]
    return out


def test_gap_sessions_hot_key_across_slices(spark):
    random.seed(7)
    base = dt.datetime(2024, 1, 1)
    events = []
    eid = 0
    for key in [1] * 4000 + [2, 3, 4] * 50:
        step = random.choice([60, 600, 1800, 1800, 1801, 7200])
        events.append((key, base + dt.timedelta(seconds=random.randint(0, 40) * step), eid))
        eid += 1
    df = spark.createDataFrame(events, "k int, ts timestamp_ntz, id int").repartition(3)
    want = _brute_sessions([(k, t, i) for k, t, i in events], 1800)
    got = {r["id"]: r["session_no"] for r in ordered.gap_sessions(df, "k", "ts", 1800).collect()}
    assert got == want


def test_gap_sessions_of_a_null_key_and_without_a_time(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(None, t, 1), (None, t + dt.timedelta(minutes=30), 2), (None, t + dt.timedelta(minutes=61), 3), (7, None, 4), (7, t, 5)],
        "k int, ts timestamp_ntz, id int",
    )
    got = {r["id"]: r["session_no"] for r in ordered.gap_sessions(df, "k", "ts", 1800).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: None, 5: 1}


def test_neighbours_across_hours_and_for_a_null_key(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(None, t, 1), (None, t + dt.timedelta(minutes=5), None), (None, t + dt.timedelta(days=3), 3), (7, t, 4)],
        "k int, ts timestamp_ntz, v int",
    )
    nxt = ordered.neighbour_values(df, "k", ["ts"], ["v"], "next").collect()
    assert sorted((r["v"] or 0, r["next_exists"], r["next_v"] or 0) for r in nxt) == [(0, True, 3), (1, True, 0), (3, False, 0), (4, False, 0)]



def test_approx_distinct_small_groups_exact(spark):
    df = spark.createDataFrame([(d, u) for d in range(5) for u in range(d * 3)] + [(9, None)], "d int, u int")
    got = rows(sketches.approx_distinct_per_group(df, ["d"], "u", out="n"))
    assert got == [(1, 3.0, 3), (2, 6.0, 6), (3, 9.0, 9), (4, 12.0, 12), (9, 0.0, 1)]


def test_approx_quantiles_null_group(spark):
    df = spark.createDataFrame([(1, float(v)) for v in range(1, 101)] + [(2, None)], "k int, v double")
    got = {r["k"]: r for r in sketches.approx_quantiles_per_group(df, ["k"], "v", {"med": 0.5}).collect()}
    assert got[1]["n_values"] == 100 and 49 <= got[1]["med"] <= 51
    assert got[2]["n_values"] == 0 and got[2]["med"] is None


def test_parse_date_formats(spark):
    vals = ["2024-03-01", " 01-03-2024 ", "01-Mar-2024", "01-MAR-2024", "31-02-2023", "N/A", "", None, "1-03-2024"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(parse_date_formats("t")).collect()]
    d = dt.date(2024, 3, 1)
    assert got == [d, d, d, None, None, None, None, None, None]


def test_ratio_and_rounding_half_up(spark):
    df = spark.createDataFrame([(2, 226), (1, 8), (3, 0), (0, 5), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d", 4)).collect()]
    assert got == [0.0088, 0.125, None, 0.0, 0.3333]
    assert [r[0] for r in df.select(ratio_half_up("n", "d", 2)).collect()] == [0.01, 0.13, None, 0.0, 0.33]
    vals = spark.createDataFrame([(0.125,), (2.675,), (-0.125,), (None,)], "v double")
    assert [r[0] for r in vals.select(round_half_up("v", 2)).collect()] == [0.13, 2.68, -0.13, None]


def _components_by_union(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components_of_long_paths_and_random_graphs(spark):
    rng = random.Random(5)
    order = list(range(200))
    rng.shuffle(order)
    path = list(zip(order, order[1:]))
    scattered = [(1000 + rng.randrange(150), 1000 + rng.randrange(150)) for _ in range(100)]
    edges = path + scattered
    df = spark.createDataFrame(edges + [(None, 3)], "a long, b long")
    got = {r.node: r.component for r in graph.connected_components(df, "a", "b").collect()}
    assert got == _components_by_union(edges)
