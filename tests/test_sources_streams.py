"""File sources and sinks, keyed tables and streaming jobs, on small files written by the tests."""

import datetime as dt
import decimal
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablecraft.plans import files, ledger
from tablecraft.sources.loads import merge_load
from tablecraft.streaming import jobs


def rows(df, *cols):
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=repr)


def test_clean_load_sets_malformed_lines_aside(spark):
    base = tempfile.mkdtemp(prefix="csvload-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    # made-up export lines: one short, one long, one with a quoted comma and newline, one repeated
    lines = [
        "emp_id,emp_name,email,salary,dept_id",
        "1,Ann,ann@x.io,100,3",
        "2,Bob,bob@x.io,200",
        "3,Cy,cy@x.io,300,4,x",
        '4,"Dee, Jr.\nSecond",,400,5',
        "1,Ann,ann@x.io,100,3",
    ]
    with open(os.path.join(src, "part-0.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    good = files.staff_csv_clean_load(spark, src, os.path.join(base, "out"), os.path.join(base, "bad"))
    assert rows(good) == [("1", "Ann", "ann@x.io", "100", "3"), ("1", "Ann", "ann@x.io", "100", "3"),
                          ("4", "Dee, Jr.\nSecond", None, "400", "5")]
    assert good.count() == 3
    bad = sorted(r[0] for r in spark.read.parquet(os.path.join(base, "bad")).collect())
    assert bad == ["2,Bob,bob@x.io,200", "3,Cy,cy@x.io,300,4,x"]


def test_json_array_chunks_round_trip(spark):
    base = tempfile.mkdtemp(prefix="chunks-")
    src = os.path.join(base, "src")
    df = spark.createDataFrame([(i, f"n{i}", None if i % 5 else f"e{i}@x", "c") for i in range(2500, 0, -1)],
                               "emp_id int, emp_name string, email string, city string")
    df.repartition(3).write.option("header", True).csv(src)
    out = rows(files.staff_csv_to_json_chunks(spark, src, os.path.join(base, "out"), 1000))
    assert out == [(0, 1000, "1", "1000"), (1, 1000, "1001", "2000"), (2, 500, "2001", "2500")]
    chunk_files = [os.path.join(dp, f) for dp, _, fs in os.walk(os.path.join(base, "out")) for f in fs if f.startswith("part-")]
    assert len(chunk_files) == 3
    for path in chunk_files:
        with open(path) as fh:
            records = json.loads(fh.read())
        assert isinstance(records, list) and len(records) in (1000, 500)


def test_sales_merge_in_any_order_and_again(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    schema = "sale_id long, v int, ingested_at timestamp_ntz"
    far = 3 * jobs.SALES_PER_PART
    b1 = spark.createDataFrame([(1, 5, t1), (2, 1, t0), (None, 4, t0)], schema)
    b2 = spark.createDataFrame([(1, 3, t0), (2, 9, t1), (far, 7, t0)], schema)
    root = tempfile.mkdtemp(prefix="sales-")
    for load in (b2, b1, b2, b1.limit(0)):
        table = jobs.merge_sales(load, root)
    assert rows(table) == sorted([(1, 5, t1), (2, 9, t1), (far, 7, t0), (None, 4, t0)], key=repr)
    assert rows(jobs.merge_sales(spark.createDataFrame([(far, 8, t1)], schema), root), "v") == [(4,), (5,), (8,), (9,)]


def test_a_load_that_was_cut_off_is_put_right_by_running_it_again(spark):
    schema = "k int, v int"
    load = spark.createDataFrame([(1, 2), (12, 3)], schema)
    root = tempfile.mkdtemp(prefix="cut-")

    def fail(rows):
        raise RuntimeError("made up for the test")

    def total(rows):
        return rows.distinct().groupBy("part").agg(F.sum("v").alias("v"))

    merge_load(spark.createDataFrame([(2, 5)], schema), root, F.col("k") % 10, total)
    with pytest.raises(RuntimeError):
        merge_load(load, root, F.col("k") % 10, fail)
    assert rows(merge_load(load, root, F.col("k") % 10, total)) == [(2,), (8,)]


def test_incremental_summary_applies_each_id_once(spark):
    rows_ = [(i, dt.datetime(2024, 1 + i % 2, 5), decimal.Decimal("1.50"), "US", "approved" if i % 3 else "declined")
             for i in range(1, 31)]
    df = spark.createDataFrame(rows_, "txn_id long, txn_ts timestamp_ntz, amount decimal(18,2), country string, status string")
    a, b = df.where("txn_id <= 20"), df.where("txn_id > 10")
    out = ledger.merge_ledger_batches(spark, [a, b, a], tempfile.mkdtemp(prefix="summary-"))
    want = ledger.ledger_month_country_summary(df)
    assert rows(out) == rows(want)


def test_stream_session_windows_with_late_event_and_restart(spark):
    base = dt.datetime(2024, 1, 1, 12, 0)

    def m(k):
        return base + dt.timedelta(minutes=k)

    # made-up clickstream: user 1 has events 0, 30, 61 minutes; the 45-minute event arrives last and late,
    # joining the two sessions; user 2's repeated event counts once
    ev = [(1, 1, m(0), m(0)), (2, 1, m(30), m(31)), (3, 1, m(61), m(62)), (4, 2, m(5), m(6)), (4, 2, m(5), m(6)),
          (5, 1, m(45), m(600))]
    df = spark.createDataFrame(ev, "event_id long, user_id long, event_ts timestamp_ntz, arr timestamp_ntz")
    root = tempfile.mkdtemp(prefix="sess-")
    src = os.path.join(root, "src")
    first, second = df.where("event_id <= 3"), df.where("event_id > 3")
    first.drop("arr").coalesce(1).write.parquet(src)

    def run():
        return jobs.stream_session_windows(spark, src, first.drop("arr").schema, os.path.join(root, "out"),
                                           os.path.join(root, "ckpt"), files_per_batch=1)

    run()
    second.drop("arr").coalesce(1).write.mode("append").parquet(src)
    got = rows(run())
    assert got == [(1, m(0), m(91), 4), (2, m(5), m(35), 1)]


def test_stream_event_dedup_restart(spark):
    ev = [(1, "a", dt.datetime(2024, 1, 1)), (1, "a", dt.datetime(2024, 1, 1)), (2, "b", dt.datetime(2024, 1, 2))]
    df = spark.createDataFrame(ev, "event_id long, event_type string, received_at timestamp_ntz")
    root = tempfile.mkdtemp(prefix="dedup-")
    src = os.path.join(root, "src")
    df.where("event_id = 1").coalesce(1).write.parquet(src)
    jobs.stream_event_dedup(spark, src, df.schema, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    # the second delivery repeats event 1 after the restart; the checkpointed state drops it
    df.where("event_id = 2").union(df.where("event_id = 1").limit(1)).coalesce(1).write.mode("append").parquet(src)
    out = jobs.stream_event_dedup(spark, src, df.schema, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    assert rows(out, "event_id") == [(1,), (2,)]


def test_sessions_from_buckets(spark):
    def t(k):
        return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=k)

    df = spark.createDataFrame(
        [(1, t(0), t(20), 3), (1, t(50), t(55), 1), (1, t(86), t(88), 2), (2, t(0), t(0), 1)],
        "u int, first_ts timestamp_ntz, last_ts timestamp_ntz, n int",
    )
    out = rows(jobs.sessions_from_buckets(df, "u", 30 * 60 * 1_000_000), "u", "session_start", "_last", "n_events")
    assert out == [(1, t(0), t(55), 4), (1, t(86), t(88), 2), (2, t(0), t(0), 1)]


def test_cli_runs_a_file_job_by_name(spark):
    from tablecraft import cli

    base = tempfile.mkdtemp(prefix="cli-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w") as fh:
        fh.write("emp_id,emp_name,email,salary,dept_id\n1,A,a@x,1,2\n2,B\n")
    cli.main(["staff_csv_clean_load", "--input", src, "--output", os.path.join(base, "out"),
              "--quarantine", os.path.join(base, "bad")])
    assert spark.read.parquet(os.path.join(base, "out")).count() == 1
    assert [r[0] for r in spark.read.parquet(os.path.join(base, "bad")).collect()] == ["2,B"]


def test_side_outputs_of_cleaning_jobs(spark, sf_dir):
    from tablecraft.plans import staff

    base = tempfile.mkdtemp(prefix="side-")
    out = staff.staff_hire_date_standardize(spark, sf_dir, os.path.join(base, "q"))
    quarantined = spark.read.parquet(os.path.join(base, "q"))
    assert quarantined.count() == out.where("NOT is_valid").count() > 0
    staff.staff_missing_values_cleanup(spark, sf_dir, os.path.join(base, "m"))
    raw = spark.read.parquet(os.path.join(sf_dir, "staff.parquet"))
    side = spark.read.parquet(os.path.join(base, "m"))
    assert side.count() == raw.where("age IS NULL").count() > 0
    assert side.where("age IS NOT NULL").count() == 0


def test_stream_sensor_windows_accept_late_rows_across_restart(spark):
    t = dt.datetime(2024, 1, 1, 12, 0)
    schema = "sensor_id long, reading_ts timestamp_ntz, reading double, metric string, received_at timestamp_ntz"
    # made-up readings: the last one belongs to the first window but arrives hours later, after a restart
    first = [(1, t, 1.0, "temp", t), (1, t + dt.timedelta(minutes=5), None, "temp", t), (1, t + dt.timedelta(minutes=12), 4.0, "temp", t)]
    late = [(1, t + dt.timedelta(minutes=9), 7.0, "temp", t + dt.timedelta(hours=5)), (2, t + dt.timedelta(hours=5), 2.0, "hum", t)]
    root = tempfile.mkdtemp(prefix="sensor-")
    src = os.path.join(root, "src")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(src)
    df_schema = spark.createDataFrame(first, schema).schema
    jobs.stream_sensor_window_stats(spark, src, df_schema, os.path.join(root, "out"), os.path.join(root, "ck"))
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(src)
    out = jobs.stream_sensor_window_stats(spark, src, df_schema, os.path.join(root, "out"), os.path.join(root, "ck"))
    assert rows(out, "sensor_id", "window_start", "n_rows", "n_readings", "avg_reading", "min_reading", "max_reading") == [
        (1, t, 3, 2, 4.0, 1.0, 7.0),
        (1, t + dt.timedelta(minutes=10), 1, 1, 4.0, 4.0, 4.0),
        (2, t + dt.timedelta(hours=5), 1, 1, 2.0, 2.0, 2.0),
    ]


def test_stream_account_balances(spark):
    t = dt.datetime(2024, 1, 1)
    schema = "txn_id long, account_id long, txn_ts timestamp_ntz, amount decimal(18,2), txn_type string"
    d = decimal.Decimal
    rows_ = [(1, 7, t, d("10.00"), "credit"), (2, 7, t + dt.timedelta(days=1), d("3.00"), " DEBIT"),
             (3, 7, t + dt.timedelta(days=2), d("5.00"), "fee"), (4, 8, t, d("1.00"), None)]
    root = tempfile.mkdtemp(prefix="bal-")
    src = os.path.join(root, "src")
    spark.createDataFrame(rows_[:2], schema).coalesce(1).write.parquet(src)
    sch = spark.createDataFrame(rows_, schema).schema
    jobs.stream_account_balances(spark, src, sch, os.path.join(root, "out"), os.path.join(root, "ck"))
    spark.createDataFrame(rows_[2:], schema).coalesce(1).write.mode("append").parquet(src)
    out = jobs.stream_account_balances(spark, src, sch, os.path.join(root, "out"), os.path.join(root, "ck"))
    assert rows(out) == [(7, d("7.00"), 3, t + dt.timedelta(days=2)), (8, d("0.00"), 1, t)]


def test_stream_purchase_upsert_keeps_newest_version(spark):
    t = dt.datetime(2024, 1, 1)
    schema = "sale_id long, quantity int, ingested_at timestamp_ntz"
    root = tempfile.mkdtemp(prefix="ups-")
    src = os.path.join(root, "src")
    # the newer version of sale 1 arrives first, the older one (and a repeat) after a restart
    spark.createDataFrame([(1, 5, t + dt.timedelta(days=1)), (2, 1, t)], schema).coalesce(1).write.parquet(src)
    sch = spark.createDataFrame([], schema).schema
    jobs.stream_purchase_upsert(spark, src, sch, os.path.join(root, "out"), os.path.join(root, "ck"))
    spark.createDataFrame([(1, 3, t), (2, 1, t)], schema).coalesce(1).write.mode("append").parquet(src)
    out = jobs.stream_purchase_upsert(spark, src, sch, os.path.join(root, "out"), os.path.join(root, "ck"))
    assert rows(out) == [(1, 5, t + dt.timedelta(days=1)), (2, 1, t)]


def test_streams_take_events_that_arrive_a_month_late(spark):
    """Made-up clickstream: a session of views and scrolls, whose late events come after a restart."""
    t = dt.datetime(2024, 1, 1)
    schema = "event_id long, user_id long, session_id string, event_ts timestamp_ntz, event_type string, received_at timestamp_ntz"

    def event(i, minute, kind="scroll", session="s", late=0):
        at = t + dt.timedelta(minutes=minute)
        return (i, 1, session, at, kind, at + dt.timedelta(days=late))

    first = [event(i, 10 * i) for i in range(5)] + [event(10 + i, 10 * i, session="z") for i in range(5)]
    newer = [event(90, 60 * 24 * 40, "view", "later")]
    late = [event(5, 50, late=30), event(5, 50, late=30), event(0, 0), event(15, 50, session="z", late=30),
            event(16, 55, "purchase", "z", late=30)]
    root = tempfile.mkdtemp(prefix="late-")
    src = os.path.join(root, "src")
    kind = spark.createDataFrame([], schema).schema
    calls = {"dedup": jobs.stream_event_dedup, "windows": jobs.stream_session_windows, "zombies": jobs.stream_zombie_sessions}
    out = {}
    for part in (first, newer, late):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(src)
        for name, job in calls.items():
            out[name] = job(spark, src, kind, os.path.join(root, name), os.path.join(root, f"{name}-ckpt"))
        if part is newer:
            assert {r["session_id"] for r in out["zombies"].collect()} == {"s", "z"}
    assert sorted(r["event_id"] for r in out["dedup"].collect()) == [0, 1, 2, 3, 4, 5, 10, 11, 12, 13, 14, 15, 16, 90]
    assert rows(out["windows"], "session_start", "n_events") == [(t, 13), (t + dt.timedelta(days=40), 1)]
    assert rows(out["zombies"]) == [("s", 1, 50, 6)]


def test_streams_take_many_small_files_at_once(spark):
    """A micro-batch costs as much as opening and saving all state, so small files must share one."""
    schema = "event_id long, user_id long, event_ts timestamp_ntz"
    root = tempfile.mkdtemp(prefix="small-")
    src, ckpt = os.path.join(root, "src"), os.path.join(root, "ckpt")
    events = spark.range(12).selectExpr("id AS event_id", "1L AS user_id", "timestamp_ntz'2024-01-01 00:00:00' AS event_ts")
    events.repartition(6, "event_id").write.option("maxRecordsPerFile", 1).parquet(src)
    out = jobs.stream_session_windows(spark, src, spark.createDataFrame([], schema).schema, os.path.join(root, "out"), ckpt)
    assert rows(out, "user_id", "n_events") == [(1, 12)]
    assert [f for f in os.listdir(os.path.join(ckpt, "offsets")) if not f.startswith(".")] == ["0"]


def _one_batch(spark, job, columns):
    """Runs `job` on six small files and checks that they shared a micro-batch; returns the result."""
    root = tempfile.mkdtemp(prefix="small-")
    src, ckpt = os.path.join(root, "src"), os.path.join(root, "ckpt")
    arrived = spark.range(6).selectExpr(*columns)
    arrived.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(src)
    out = job(spark, src, arrived.schema, os.path.join(root, "out"), ckpt)
    assert [f for f in os.listdir(os.path.join(ckpt, "offsets")) if not f.startswith(".")] == ["0"]
    return out


def test_zombie_stream_takes_small_files_at_once(spark):
    at = "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 10 * id) AS event_ts"
    out = _one_batch(spark, jobs.stream_zombie_sessions, ["id AS event_id", "1L AS user_id", "'s' AS session_id", "'scroll' AS event_type", at])
    assert rows(out) == [("s", 1, 50, 6)]


def test_sales_stream_takes_small_files_at_once(spark):
    at = "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(id) AS ingested_at"
    out = _one_batch(spark, jobs.stream_purchase_upsert, ["id % 2 AS sale_id", "id AS quantity", at])
    assert rows(out, "sale_id", "quantity") == [(0, 4), (1, 5)]


def test_sensor_stream_takes_small_files_at_once(spark):
    at = "timestamp_ntz'2024-01-01 00:00:00' AS reading_ts"
    out = _one_batch(spark, jobs.stream_sensor_window_stats, ["1L AS sensor_id", "'temp' AS metric", "CAST(id AS double) AS reading", at])
    assert rows(out, "n_rows", "avg_reading") == [(6, 2.5)]


@pytest.fixture
def started(monkeypatch):
    """The streaming queries that a test starts."""
    queries, start = [], DataStreamWriter.start

    def begin(writer, *args, **options):
        queries.append(start(writer, *args, **options))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", begin)
    return queries


def _rows_counted(queries):
    """Rows of state as counted by each stateful operator; counting them costs a look-up for every write."""
    return [s["numRowsTotal"] for q in queries for p in q.recentProgress for s in p["stateOperators"]]


def test_zombie_stream_writes_state_without_counting_it(spark, started):
    at = "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 10 * id) AS event_ts"
    _one_batch(spark, jobs.stream_zombie_sessions, ["id AS event_id", "1L AS user_id", "'s' AS session_id", "'scroll' AS event_type", at])
    assert _rows_counted(started) == [0, 0]


def test_sensor_stream_writes_state_without_counting_it(spark, started):
    at = "timestamp_ntz'2024-01-01 00:00:00' AS reading_ts"
    _one_batch(spark, jobs.stream_sensor_window_stats, ["1L AS sensor_id", "'temp' AS metric", "CAST(id AS double) AS reading", at])
    assert _rows_counted(started) == [0]
