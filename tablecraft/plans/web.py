"""Clickstream jobs over `web_events`.

The feed is at-least-once: a repeated event_id is an identical row, removed by `unique_events`.
Event types are compared trimmed and lower-cased (`kind`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import norm_text, ratio_half_up
from tablecraft.operators import aggregates as ag, joins as jn, windows as wn
from tablecraft.operators.ordered import gap_sessions
from tablecraft.operators.sketches import approx_distinct_per_group
from tablecraft.plans.common import EVENTS_CTE, unique_events
from tablecraft.sources.tables import read_table


def _events(spark, folder, cols) -> DataFrame:
    return unique_events(read_table(spark, folder, "web_events"), cols)


def subscription_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """For users with both a trial and a paid phase, each phase's mean usage value (2 places)."""
    e = _events(spark, folder, ["user_id", "event_type", "event_value"])
    k = F.col("kind")
    return ag.conversion_averages(e, "user_id", "event_value", k == "trial_start", k == "paid_start")


SUBSCRIPTION_CONVERSION_SQL = f"""
WITH {EVENTS_CTE}
SELECT user_id,
       CAST(round(CAST(avg(event_value) FILTER (WHERE kind = 'trial_start') AS DECIMAL(38,12)), 2) AS DOUBLE) AS trial_avg,
       CAST(round(CAST(avg(event_value) FILTER (WHERE kind = 'paid_start') AS DECIMAL(38,12)), 2) AS DOUBLE) AS paid_avg
FROM e GROUP BY user_id
HAVING count(*) FILTER (WHERE kind = 'trial_start') > 0 AND count(*) FILTER (WHERE kind = 'paid_start') > 0
"""


def zombie_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions longer than 30 whole minutes with at least 5 scrolls, under 0.2 clicks per scroll and no purchase."""
    e = _events(spark, folder, ["user_id", "session_id", "event_ts", "event_type"]).where(F.col("session_id").isNotNull())
    return ag.idle_sessions(e, "session_id", "event_ts", F.col("kind"), owner="user_id")


ZOMBIE_SESSIONS_SQL = f"""
WITH {EVENTS_CTE},
g AS (
  SELECT session_id, min(user_id) AS user_id,
         (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) // 60000000 AS duration_minutes,
         count(*) FILTER (WHERE kind = 'scroll') AS scroll_count,
         count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'purchase') AS purchase_count
  FROM e WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT session_id, user_id, duration_minutes, scroll_count FROM g
WHERE duration_minutes > 30 AND scroll_count >= 5 AND click_count < 0.2 * scroll_count AND purchase_count = 0
"""


def distinct_user_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, event type as stored) pairs."""
    return read_table(spark, folder, "web_events").select("user_id", "event_type").distinct()


DISTINCT_USER_EVENT_TYPES_SQL = "SELECT DISTINCT user_id, event_type FROM web_events"


def _login_days(spark, folder) -> DataFrame:
    e = _events(spark, folder, ["user_id", "event_ts", "event_type"])
    return e.where(F.col("kind") == "login").select("user_id", F.to_date("event_ts").alias("day"))


def login_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of two or more consecutive login days per user."""
    return wn.consecutive_streaks(_login_days(spark, folder), "user_id", "day", 2)


LOGIN_STREAKS_SQL = f"""
WITH {EVENTS_CTE},
d AS (SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS day FROM e WHERE kind = 'login'),
g AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT user_id, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS streak_days
FROM g GROUP BY user_id, grp HAVING count(*) >= 2
"""


def adjacent_login_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user with at least two pairs of logins on consecutive days: the pair count, first and last day."""
    return wn.adjacent_day_summary(_login_days(spark, folder), "user_id", "day", 2)


ADJACENT_LOGIN_DAY_SUMMARY_SQL = f"""
WITH {EVENTS_CTE},
d AS (SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS day FROM e WHERE kind = 'login'),
p AS (SELECT a.user_id, a.day FROM d a JOIN d b ON a.user_id = b.user_id AND b.day = a.day + 1)
SELECT user_id, count(*) AS pair_count, min(day) AS start_date, CAST(max(day) + 1 AS DATE) AS end_date
FROM p GROUP BY user_id HAVING count(*) >= 2
"""


def days_to_purchase_after_error(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: days from the first error to the first purchase on a later day."""
    e = _events(spark, folder, ["user_id", "event_ts", "event_type"]).withColumn("day", F.to_date("event_ts"))
    k = F.col("kind")
    return jn.time_to_followup(
        e, "user_id", "day", k == "error", k == "purchase", ("first_error_date", "first_purchase_date", "days")
    ).select("user_id", "first_error_date", "first_purchase_date", F.col("days").cast("int"))


DAYS_TO_PURCHASE_AFTER_ERROR_SQL = f"""
WITH {EVENTS_CTE},
f AS (SELECT user_id, min(CAST(event_ts AS DATE)) AS first_error_date FROM e WHERE kind = 'error' GROUP BY user_id),
p AS (
  SELECT f.user_id, f.first_error_date, min(CAST(e.event_ts AS DATE)) AS first_purchase_date
  FROM f JOIN e ON e.user_id = f.user_id AND e.kind = 'purchase' AND CAST(e.event_ts AS DATE) > f.first_error_date
  GROUP BY f.user_id, f.first_error_date
)
SELECT user_id, first_error_date, first_purchase_date, CAST(first_purchase_date - first_error_date AS INTEGER) AS days FROM p
"""


def session_navigation_path(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's pages in visit order (event_ts, then event_id), revisits kept, with its user and length."""
    e = _events(spark, folder, ["user_id", "session_id", "event_ts", "page"]).where(F.col("session_id").isNotNull())
    paths = ag.ordered_path(e, "session_id", "page", ["event_ts", "event_id"], "path", (F.min("user_id").alias("user_id"),))
    return paths.select("session_id", "user_id", F.size("path").alias("n_steps"), "path")


SESSION_NAVIGATION_PATH_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, session_id, event_ts, page FROM web_events WHERE session_id IS NOT NULL)
SELECT session_id, min(user_id) AS user_id, CAST(count(*) AS INTEGER) AS n_steps,
       list(page ORDER BY event_ts, event_id) AS path
FROM e GROUP BY session_id
"""


def web_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: active users, sessions, events, purchases and purchase value.

    Events are first added up per session, so the distinct counts run over far fewer rows.
    """
    e = _events(spark, folder, ["user_id", "session_id", "event_ts", "event_type", "event_value"])
    is_p = F.col("kind") == "purchase"
    visits = e.groupBy(F.to_date("event_ts").alias("event_date"), "user_id", "session_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_p).alias("p"), F.sum(F.when(is_p, F.col("event_value"))).alias("value")
    )
    return visits.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum("n").alias("events"),
        F.sum("p").alias("purchases"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("purchase_value"),
    )


WEB_DAILY_ACTIVITY_SQL = f"""
WITH {EVENTS_CTE}
SELECT CAST(event_ts AS DATE) AS event_date, count(DISTINCT user_id) AS active_users,
       count(DISTINCT session_id) AS sessions, count(*) AS events,
       count(*) FILTER (WHERE kind = 'purchase') AS purchases,
       COALESCE(sum(event_value) FILTER (WHERE kind = 'purchase'), 0) AS purchase_value
FROM e GROUP BY 1
"""


def click_then_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase events whose immediately preceding event in the same session is a click.

    Crawler sessions are long, so the preceding event is looked up hour by hour.
    """
    e = _events(spark, folder, ["session_id", "event_ts", "event_type"]).where(F.col("session_id").isNotNull())
    return wn.state_transitions(e, "session_id", "kind", ["event_ts", "event_id"], "click", "purchase", spread_keys=True).select(
        "event_id", "session_id", "event_ts"
    )


CLICK_THEN_PURCHASE_SQL = f"""
WITH {EVENTS_CTE},
l AS (SELECT *, lag(kind) OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS prev FROM e WHERE session_id IS NOT NULL)
SELECT event_id, session_id, event_ts FROM l WHERE kind = 'purchase' AND prev = 'click'
"""


def sessionize_events(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Every event with its user's session number, a new session after more than 30 minutes of silence.

    Sessions are found from half-hour spans, so the crawler account with a tenth of all events is
    numbered by many tasks in parallel.
    """
    e = _events(spark, folder, ["user_id", "event_ts"])
    return gap_sessions(e, "user_id", "event_ts", gap_seconds, "session_no").select(
        "event_id", "user_id", "session_no"
    )


SESSIONIZE_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, event_ts FROM web_events),
f AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                   OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS nw
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
)
SELECT event_id, user_id,
       CAST(sum(nw) OVER (PARTITION BY user_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS session_no
FROM f
"""


def approx_daily_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the estimated number of distinct users (HyperLogLog, well within 5%) and the exact row count."""
    e = read_table(spark, folder, "web_events").withColumn("event_date", F.to_date("event_ts"))
    return approx_distinct_per_group(e, ["event_date"], "user_id", out="approx_users").withColumnRenamed(
        "n_rows", "n_events"
    )


APPROX_DAILY_UNIQUE_USERS_EXACT_SQL = """
SELECT CAST(event_ts AS DATE) AS event_date, CAST(count(DISTINCT user_id) AS DOUBLE) AS approx_users, count(*) AS n_events
FROM web_events GROUP BY 1
"""


def event_type_counts(events: DataFrame, types: list[str], key: str = "user_id") -> DataFrame:
    """One row per key with a count column n_<type> per listed type (0 when none); other types are not counted."""
    e = unique_events(events, [key, "event_type"])
    return e.groupBy(key).agg(*[F.count_if(F.col("kind") == t).alias(f"n_{t}") for t in types])


def user_event_type_totals(wide: DataFrame, cols: list[str], key: str = "user_id") -> DataFrame:
    """Adds `total`, the row-wise sum of the count columns of a wide per-user table."""
    from tablecraft.operators.rows import row_total

    return row_total(wide.select(key, *cols), cols, out="total")


def late_event_share_by_day(spark: SparkSession, folder: str, delay_seconds: int = 3600) -> DataFrame:
    """Per event date: events, events received more than `delay_seconds` after they happened, and their
    share, to size streaming watermarks."""
    e = _events(spark, folder, ["event_ts", "received_at"])
    late = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("received_at")) > F.lit(delay_seconds * 1_000_000)
    g = e.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late_events")
    )
    return g.withColumn("late_share", ratio_half_up("late_events", "events", 4))


LATE_EVENT_SHARE_BY_DAY_SQL = """
WITH e AS (SELECT DISTINCT event_id, event_ts, received_at FROM web_events),
g AS (
  SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS events,
         count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) > 3600000000) AS late_events
  FROM e GROUP BY 1
)
SELECT *, ((2 * late_events * 10000 + events) // (2 * events)) / 10000.0 AS late_share FROM g
"""


def web_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, how many browsing sessions go from viewing to filling a cart to purchasing, in that order.

    A session gets as far as its first view, its first cart event after that and a purchase after that, so
    three minima decide; a session's events are never sorted, however many it has. Repeats change no minimum.
    """
    moment = F.struct("event_ts", "event_id")
    events = read_table(spark, folder, "web_events").where("session_id IS NOT NULL").select(
        "session_id", "event_ts", norm_text("event_type").alias("kind"), moment.alias("at")
    )
    sessions = events.groupBy("session_id").agg(F.min("event_ts").alias("start"), F.min(F.when(F.col("kind") == "view", F.col("at"))).alias("viewed"))
    for kind, before, stage in (("add_to_cart", "viewed", "carted"), ("purchase", "carted", "purchased")):
        later = events.where(F.col("kind") == kind).join(sessions.select("session_id", before), "session_id").where(F.col("at") > F.col(before))
        sessions = sessions.join(later.groupBy("session_id").agg(F.min("at").alias(stage)), "session_id", "left")
    return sessions.groupBy(F.date_format("start", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("sessions"), *[F.count(stage).alias(stage) for stage in ("viewed", "carted", "purchased")],
        (F.count("purchased") / F.count("*")).alias("conversion"),
    )


WEB_CONVERSION_FUNNEL_SQL = f"""
WITH {EVENTS_CTE},
o AS (SELECT session_id, event_ts, kind, row_number() OVER (PARTITION BY session_id ORDER BY event_ts NULLS FIRST, event_id) AS i FROM e WHERE session_id IS NOT NULL),
v AS (SELECT session_id, strftime(min(event_ts), '%Y-%m') AS month, min(i) FILTER (WHERE kind = 'view') AS v FROM o GROUP BY 1),
c AS (SELECT v.session_id, month, v, min(i) FILTER (WHERE kind = 'add_to_cart' AND i > v) AS c FROM v JOIN o USING (session_id) GROUP BY 1, 2, 3),
p AS (SELECT c.session_id, month, v, c, min(i) FILTER (WHERE kind = 'purchase' AND i > c) AS p FROM c JOIN o USING (session_id) GROUP BY 1, 2, 3, 4)
SELECT month, count(*) AS sessions, count(v) AS viewed, count(c) AS carted, count(p) AS purchased, count(p) / count(*) AS conversion FROM p GROUP BY month
"""
