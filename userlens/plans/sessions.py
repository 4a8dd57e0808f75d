"""Sessions: by client session id, by inactivity gap, gaps between them, funnels, stitching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlens.functions import normalize as N
from userlens.functions.time import period_index, seconds_between
from userlens.operators.intervals import events_to_intervals, merge_intervals
from userlens.operators.median import exact_median
from userlens.operators.ordered import ordered_within_key
from userlens.plans import sql

# Inactivity that ends a session.
SESSION_GAP_SECONDS = 30 * 60

# Funnel steps: (step, stage name, event kind, section of the page path or None).
FUNNEL_STEPS = [
    (1, "product", "page_view", "product"),
    (2, "cart", "page_view", "cart"),
    (3, "checkout", "page_view", "checkout"),
    (4, "purchase", "purchase", None),
]


def sessionize_by_id(events: DataFrame) -> DataFrame:
    """One row per client session id with its user, span, counts, purchase flag and device."""
    kind = F.col("kind")
    per_session = (events.filter(F.col("session_id").isNotNull())
                   .groupBy("session_id").agg(
                       F.min("user_id").alias("user_id"),
                       F.countDistinct("user_id").alias("n_users"),
                       F.min("ts").alias("start_ts"),
                       F.max("ts").alias("end_ts"),
                       F.count(F.lit(1)).alias("n_events"),
                       F.count(F.when(kind == "page_view", 1)).alias("n_page_views"),
                       F.max(kind == "purchase").alias("has_purchase"),
                       F.min_by("device", F.struct("ts", "activity_id")).alias("device")))
    return per_session.select("session_id", "user_id", "n_users", "start_ts", "end_ts",
                              seconds_between("end_ts", "start_ts").alias("duration_s"),
                              "n_events", "n_page_views", "has_purchase", "device")


def sessionize_by_gap(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user, sessions that end after ``gap_seconds`` without activity."""
    known = events.filter(F.col("user_id").isNotNull())
    sessions = merge_intervals(events_to_intervals(known, "user_id", "ts", gap_seconds), "user_id", gap_seconds)
    return sessions.select("user_id", "session_index", "start_ts", "end_ts", "n_events")


def inter_session_gaps(sessions: DataFrame) -> DataFrame:
    """Per user with two or more sessions: count, exact median and maximum gap in seconds."""
    order = Window.partitionBy("user_id").orderBy("session_index")
    gaps = (sessions.withColumn("_next_start", F.lead("start_ts").over(order))
            .filter(F.col("_next_start").isNotNull())
            .select("user_id", seconds_between("_next_start", "end_ts").alias("gap_s")))
    stats = gaps.groupBy("user_id").agg(
        (F.count(F.lit(1)) + 1).alias("n_sessions"), F.max("gap_s").alias("max_gap_s"))
    medians = exact_median(gaps, ["user_id"], "gap_s", "median_gap_s")
    return stats.join(medians, "user_id").select("user_id", "n_sessions", "median_gap_s", "max_gap_s")


def session_funnel(events: DataFrame) -> DataFrame:
    """Sessions reaching each funnel step in time order, and the rate against step 1.

    Each step joins the step's events (a small filtered subset) with the
    sessions that reached the previous step, keyed by session id, and keeps
    the earliest qualifying time; no per-session event lists are built.
    """
    with_session = events.filter(F.col("session_id").isNotNull()).withColumn("_section", N.section("path"))
    reached = None
    counts = []
    for step, stage, kind, section in FUNNEL_STEPS:
        cond = F.col("kind") == kind
        if section is not None:
            cond = cond & (F.col("_section") == section)
        step_events = with_session.filter(cond).select("session_id", "ts")
        if reached is not None:
            step_events = (step_events.join(reached, "session_id")
                           .filter(F.col("ts") >= F.col("_prev_ts")).select("session_id", "ts"))
        reached = step_events.groupBy("session_id").agg(F.min("ts").alias("_prev_ts"))
        counts.append(reached.agg(F.count(F.lit(1)).alias("n_sessions"))
                      .select(F.lit(step).alias("step"), F.lit(stage).alias("stage"), "n_sessions"))
    funnel = counts[0]
    for more in counts[1:]:
        funnel = funnel.unionByName(more)
    first = Window.orderBy("step")
    reached_first = F.first("n_sessions").over(first.rowsBetween(Window.unboundedPreceding, 0))
    return funnel.withColumn("rate", F.try_divide(F.col("n_sessions"), reached_first)).select(
        F.col("step").cast("int").alias("step"), "stage", "n_sessions", "rate")


def anonymous_session_stitching(events: DataFrame, session_users: DataFrame) -> DataFrame:
    """Attribute each anonymous event to the one known user of its session, or say why not.

    ``session_users`` may be the clean events without repeat removal: only
    distinct users per session are read from it.
    """
    per_session = (session_users.filter(F.col("session_id").isNotNull())
                   .groupBy(F.col("session_id").alias("_session"))
                   .agg(F.countDistinct("user_id").alias("_n_users"), F.min("user_id").alias("_user")))
    anonymous = events.filter(F.col("user_id").isNull()).select("activity_id", "session_id")
    # Events without a session match nothing; their own ids as keys spread them over the tasks.
    key = F.coalesce("session_id", F.col("activity_id").cast("string"))
    joined = anonymous.withColumn("_key", key).join(
        per_session, (F.col("_key") == F.col("_session")) & F.col("session_id").isNotNull(), "left")
    reason = (F.when(F.col("session_id").isNull(), F.lit("no_session"))
              .when(F.col("_n_users") == 0, F.lit("no_user"))
              .when(F.col("_n_users") >= 2, F.lit("ambiguous"))
              .otherwise(F.lit("single_user")))
    return joined.select("activity_id", "session_id", reason.alias("reason"),
                         F.when(F.col("_n_users") == 1, F.col("_user")).alias("stitched_user_id"))


def section_transitions(events: DataFrame) -> DataFrame:
    """Moves between site sections on consecutive page views of a client session.

    Page views of a session are ordered by (ts, activity_id); every page
    view after the session's first yields one transition from the previous
    view's section.  One row per (from_section, to_section): transitions,
    sessions showing it, and its share of all transitions leaving
    from_section.  The per-session order is split by UTC hour, so a huge
    bot session is spread over many tasks.  ``events``: one row per activity_id.
    """
    views = (events.filter((F.col("kind") == "page_view") & F.col("session_id").isNotNull())
             .select("session_id", "activity_id", "ts", N.section("path").alias("to_section")))
    ordered = ordered_within_key(views, "session_id", ["ts", "activity_id"], period_index("ts", 3600),
                                 previous={"from_section": "to_section"}, position="_pos")
    pairs = (ordered.filter(F.col("_pos") > 1)
             .groupBy("from_section", "to_section")
             .agg(F.count(F.lit(1)).alias("n_transitions"), F.countDistinct("session_id").alias("n_sessions")))
    leaving = Window.partitionBy("from_section")
    return pairs.withColumn("share", F.col("n_transitions") / F.sum("n_transitions").over(leaving))


TOP_PATHS = 50


def session_paths(events: DataFrame, top: int = TOP_PATHS) -> DataFrame:
    """The most common three-step section paths on consecutive page views of client sessions.

    Every page view with a page view before and after it in its session
    (order: ts, then activity_id) is the middle of one path.  Returns the
    ``top`` paths by occurrences (ties by the sections, ascending) with the
    sessions showing them.  ``events``: one row per activity_id.
    """
    views = (events.filter((F.col("kind") == "page_view") & F.col("session_id").isNotNull())
             .select("session_id", "activity_id", "ts", N.section("path").alias("second")))
    ordered = ordered_within_key(views, "session_id", ["ts", "activity_id"], period_index("ts", 3600),
                                 previous={"first": "second"}, following={"third": "second"})
    paths = (ordered.filter(F.col("first").isNotNull() & F.col("third").isNotNull())
             .groupBy("first", "second", "third")
             .agg(F.count(F.lit(1)).alias("n_paths"), F.countDistinct("session_id").alias("n_sessions")))
    order = [F.col("n_paths").desc(), F.col("first"), F.col("second"), F.col("third")]
    # A top-n report: per-partition top-n, then one merge of n rows per partition.
    best = paths.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "first", "second", "third", "n_paths", "n_sessions")


SESSIONIZE_BY_ID_SQL = f"""WITH {sql.CLEAN_ACTIVITY}
SELECT session_id, min(user_id) AS user_id, count(DISTINCT user_id) AS n_users, min(ts) AS start_ts,
       max(ts) AS end_ts, {sql.seconds('max(ts)', 'min(ts)')} AS duration_s, count(*) AS n_events,
       count(*) FILTER (WHERE kind = 'page_view') AS n_page_views, bool_or(kind = 'purchase') AS has_purchase,
       arg_min_null(device, (ts, activity_id)) AS device
FROM clean WHERE session_id IS NOT NULL GROUP BY session_id"""

GAP_SESSIONS = f"""{sql.CLEAN_ACTIVITY},
o AS (SELECT user_id, ts, activity_id,
             CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts, activity_id) IS NULL
                    OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts, activity_id))
                       > 1800000000 THEN 1 ELSE 0 END AS new_session
      FROM clean WHERE user_id IS NOT NULL),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts, activity_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index FROM o),
sessions AS (SELECT user_id, CAST(session_index AS INTEGER) AS session_index, min(ts) AS start_ts,
                    max(ts) AS end_ts, count(*) AS n_events FROM n GROUP BY 1, 2)"""

SESSIONIZE_BY_GAP_SQL = f"WITH {GAP_SESSIONS} SELECT * FROM sessions"

INTER_SESSION_GAPS_SQL = f"""WITH {GAP_SESSIONS},
g AS (SELECT user_id, {sql.seconds('lead(start_ts) OVER (PARTITION BY user_id ORDER BY session_index)', 'end_ts')}
             AS gap FROM sessions)
SELECT user_id, count(*) + 1 AS n_sessions, median(gap) AS median_gap_s, max(gap) AS max_gap_s
FROM g WHERE gap IS NOT NULL GROUP BY user_id"""

SESSION_FUNNEL_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
e AS (SELECT session_id, ts, kind, regexp_extract(path, '^/*([^/?]*)', 1) AS section FROM clean
      WHERE session_id IS NOT NULL),
s1 AS (SELECT session_id, min(ts) AS t FROM e WHERE kind = 'page_view' AND section = 'product' GROUP BY 1),
s2 AS (SELECT e.session_id, min(e.ts) AS t FROM e JOIN s1 USING (session_id)
       WHERE kind = 'page_view' AND section = 'cart' AND e.ts >= s1.t GROUP BY 1),
s3 AS (SELECT e.session_id, min(e.ts) AS t FROM e JOIN s2 USING (session_id)
       WHERE kind = 'page_view' AND section = 'checkout' AND e.ts >= s2.t GROUP BY 1),
s4 AS (SELECT e.session_id, min(e.ts) AS t FROM e JOIN s3 USING (session_id)
       WHERE kind = 'purchase' AND e.ts >= s3.t GROUP BY 1),
c AS (SELECT 1 AS step, 'product' AS stage, count(*) AS n_sessions FROM s1
      UNION ALL SELECT 2, 'cart', count(*) FROM s2
      UNION ALL SELECT 3, 'checkout', count(*) FROM s3
      UNION ALL SELECT 4, 'purchase', count(*) FROM s4)
SELECT CAST(step AS INTEGER) AS step, stage, n_sessions, n_sessions / (SELECT n_sessions FROM c WHERE step = 1) AS rate
FROM c"""

ANONYMOUS_SESSION_STITCHING_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
s AS (SELECT session_id, count(DISTINCT user_id) AS nu, min(user_id) AS u FROM clean
      WHERE session_id IS NOT NULL GROUP BY 1)
SELECT c.activity_id, c.session_id,
       CASE WHEN c.session_id IS NULL THEN 'no_session' WHEN s.nu = 0 THEN 'no_user'
            WHEN s.nu >= 2 THEN 'ambiguous' ELSE 'single_user' END AS reason,
       CASE WHEN s.nu = 1 THEN s.u END AS stitched_user_id
FROM clean c LEFT JOIN s USING (session_id) WHERE c.user_id IS NULL"""

SECTION_TRANSITIONS_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
v AS (SELECT session_id, regexp_extract(path, '^/*([^/?]*)', 1) AS to_section,
             lag(regexp_extract(path, '^/*([^/?]*)', 1)) OVER (PARTITION BY session_id ORDER BY ts, activity_id)
               AS from_section,
             row_number() OVER (PARTITION BY session_id ORDER BY ts, activity_id) AS pos
      FROM clean WHERE kind = 'page_view' AND session_id IS NOT NULL),
p AS (SELECT from_section, to_section, count(*) AS n_transitions, count(DISTINCT session_id) AS n_sessions
      FROM v WHERE pos > 1 GROUP BY 1, 2)
SELECT *, n_transitions / sum(n_transitions) OVER (PARTITION BY from_section) AS share FROM p"""

SESSION_PATHS_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
v AS (SELECT session_id, regexp_extract(path, '^/*([^/?]*)', 1) AS second,
             lag(regexp_extract(path, '^/*([^/?]*)', 1)) OVER w AS first,
             lead(regexp_extract(path, '^/*([^/?]*)', 1)) OVER w AS third
      FROM clean WHERE kind = 'page_view' AND session_id IS NOT NULL
      WINDOW w AS (PARTITION BY session_id ORDER BY ts, activity_id)),
p AS (SELECT first, second, third, count(*) AS n_paths, count(DISTINCT session_id) AS n_sessions
      FROM v WHERE first IS NOT NULL AND third IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n_paths DESC, first, second, third) AS INTEGER) AS rank,
                      first, second, third, n_paths, n_sessions FROM p) WHERE rank <= 50"""
