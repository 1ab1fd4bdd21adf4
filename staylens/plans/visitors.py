"""Visitors of the site: their way through it, the errors they meet, accounts used together and the history of their records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.changelog import all_null, changed_versions, version_intervals
from staylens.operators.components import components
from staylens.plans.clicks import CLICKS_SQL, CURRENT_USERS_SQL, USER_VALUES, clicks, current_users

# The page of a request such as 'GET /a.html?b=1 HTTP/1.1': what follows the first space, without its parameters.
PAGE = "^[^ ]* ([^ ?]*)"


def page(request: Column) -> Column:
    """Page of a request; NULL without a request, empty when it names none."""
    return F.regexp_extract(request, PAGE, 1)


def member_page_errors(records: DataFrame, user_updates: DataFrame, level: str = "Platinum", minutes: int = 5) -> DataFrame:
    """Errors that members of ``level`` meet per page and window, and how many members meet them.

    Errors are counted per user first, so a busy user is one row per page
    and window when the users' levels are joined.
    """
    errors = clicks(records).where("status > 400 and userid is not null").select("userid", page(F.col("request")).alias("page"), "event_ts")
    per_user = errors.where("page != ''").groupBy("userid", "page", F.window("event_ts", f"{minutes} minutes").start.alias("event_ts")).count()
    members = current_users(user_updates).where(F.col("level") == level).select(F.col("user_id").alias("userid"))
    return per_user.join(members, "userid", "left_semi").groupBy("page", "event_ts").agg(F.sum("count").alias("errors"), F.count("*").alias("members"))


def page_transitions(records: DataFrame, gap_s: int = 30, slice_s: int = 60) -> DataFrame:
    """Steps from one page to the next within a session, and the users who make them.

    Clicks equal in user, time and request count once. Clicks on anything
    but pages only keep a session alive. A user's clicks are followed within
    time slices of ``slice_s``; where the user stood at the end of a slice is
    carried on from one row per slice, so no task follows a busy user alone.
    """
    seen = clicks(records).where("userid is not null").select("userid", "event_ts", "request").distinct()
    html = F.when(F.col("request").contains("html"), F.nullif(page(F.col("request")), F.lit("")))
    sliced = seen.withColumn("page", html).withColumn("slice", F.floor(F.unix_seconds("event_ts") / slice_s))

    def pause(earlier: str, later: str) -> Column:
        return F.unix_micros(later) - F.unix_micros(earlier) > gap_s * 1_000_000

    # Where the user stands after a click: on its page, or on none once a session starts with something else.
    in_order = Window.partitionBy("userid", "slice").orderBy("event_ts", "request")
    starts = F.coalesce(pause("before", "event_ts"), F.lit(False))
    stands = F.when(F.col("page").isNotNull() | F.col("starts"), F.struct("page"))
    followed = sliced.withColumn("before", F.lag("event_ts").over(in_order)).withColumn("starts", starts).withColumn("stands", stands)

    ends = followed.groupBy("userid", "slice").agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"),
        F.max_by("stands", F.when(F.col("stands").isNotNull(), F.struct("event_ts", "request"))).alias("stands"),
    )
    slices = Window.partitionBy("userid").orderBy("slice")
    ends = ends.withColumn("previous", F.lag("last").over(slices))
    fresh = ends.withColumn("fresh", F.coalesce(pause("previous", "first"), F.lit(True)))
    nowhere = F.when(F.col("fresh"), F.struct(F.lit(None).cast("string").alias("page")))
    stood = F.last(F.coalesce("stands", nowhere), ignorenulls=True).over(slices.rowsBetween(Window.unboundedPreceding, -1))
    carried = fresh.select("userid", "slice", F.when(~F.col("fresh"), stood).alias("carried"))

    earlier = F.last("stands", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    steps = followed.withColumn("earlier", earlier).where("page is not null and not starts").join(carried, ["userid", "slice"])
    steps = steps.select("userid", F.coalesce("earlier", "carried")["page"].alias("from_page"), F.col("page").alias("to_page"))
    per_user = steps.where("from_page is not null").groupBy("from_page", "to_page", "userid").count()
    return per_user.groupBy("from_page", "to_page").agg(F.sum("count").alias("steps"), F.count("*").alias("users"))


def linked_accounts(records: DataFrame) -> DataFrame:
    """Users grouped by addresses that they used within the same hour, directly or through other users.

    All users of an address and hour are linked to the smallest of them,
    not to each other, so a busy address makes no pairs.
    """
    used = clicks(records).where("userid is not null and ip != ''").select("userid", "ip", F.date_trunc("hour", "event_ts").alias("hour")).distinct()
    least = used.groupBy("ip", "hour").agg(F.min("userid").alias("least"))
    groups = components(used.join(least, ["ip", "hour"]).select("userid", "least")).toDF("userid", "group_id")
    grouped = used.select("userid").distinct().join(groups, "userid", "left").select("userid", F.coalesce("group_id", "userid").alias("group_id"))
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("group_users")), "group_id").select("userid", "group_id", "group_users")


def user_history(user_updates: DataFrame) -> DataFrame:
    """Every version of every user's record with the time from and to which it was valid.

    A record that repeats the one before it continues that version, and a
    deletion ends it. Of records with the same time the last one counts.
    """
    newest = F.max_by(F.struct(*USER_VALUES), "offset").alias("record")
    at_once = user_updates.groupBy("user_id", "rowtime").agg(newest).select("user_id", "rowtime", "record.*")
    changes = changed_versions(at_once, "user_id", "rowtime", USER_VALUES)
    versions = version_intervals(changes, "user_id", "rowtime", "rowtime", USER_VALUES).where(~all_null(USER_VALUES))
    return versions.select("user_id", *USER_VALUES, "valid_from", "valid_to")


_SQL_PAGE = f"regexp_extract(request, '{PAGE}', 1)"

MEMBER_PAGE_ERRORS_SQL = f"""
SELECT {_SQL_PAGE} AS page, time_bucket(INTERVAL 5 MINUTE, event_ts) AS event_ts, count(*) AS errors, count(DISTINCT userid) AS members
FROM ({CLICKS_SQL}) WHERE status > 400 AND {_SQL_PAGE} != '' AND userid IN (SELECT user_id FROM ({CURRENT_USERS_SQL}) WHERE level = 'Platinum')
GROUP BY 1, 2
"""

PAGE_TRANSITIONS_SQL = f"""
WITH c AS (SELECT DISTINCT userid, event_ts, request FROM ({CLICKS_SQL}) WHERE userid IS NOT NULL),
f AS (SELECT *, coalesce(event_ts - lag(event_ts) OVER w > INTERVAL 30 SECOND, true)::INT AS new FROM c WINDOW w AS (PARTITION BY userid ORDER BY event_ts, request)),
s AS (SELECT *, sum(new) OVER (PARTITION BY userid ORDER BY event_ts, request ROWS UNBOUNDED PRECEDING) AS session FROM f),
p AS (SELECT userid, {_SQL_PAGE} AS to_page, lag({_SQL_PAGE}) OVER (PARTITION BY userid, session ORDER BY event_ts, request) AS from_page
      FROM s WHERE contains(request, 'html') AND {_SQL_PAGE} != '')
SELECT from_page, to_page, count(*) AS steps, count(DISTINCT userid) AS users FROM p WHERE from_page IS NOT NULL GROUP BY 1, 2
"""

LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE used AS MATERIALIZED (SELECT DISTINCT userid, ip, date_trunc('hour', event_ts) AS hour FROM ({CLICKS_SQL}) WHERE userid IS NOT NULL AND ip != ''),
link AS MATERIALIZED (SELECT DISTINCT a.userid AS a, b.userid AS b FROM used a JOIN used b USING (ip, hour)),
reach AS (SELECT DISTINCT userid AS a, userid AS b FROM used UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a)
SELECT a AS userid, min(b) AS group_id, count(*) AS group_users FROM reach GROUP BY a
"""

USER_HISTORY_SQL = f"""
WITH r AS (SELECT user_id, rowtime, struct_pack({', '.join(f'{v} := {v}' for v in USER_VALUES)}) AS record FROM user_updates
           QUALIFY row_number() OVER (PARTITION BY user_id, rowtime ORDER BY "offset" DESC) = 1),
c AS (SELECT * FROM r QUALIFY lag(record) OVER (PARTITION BY user_id ORDER BY rowtime) IS DISTINCT FROM record),
v AS (SELECT *, lead(rowtime) OVER (PARTITION BY user_id ORDER BY rowtime) AS until FROM c)
SELECT user_id, {', '.join(f'record.{v}' for v in USER_VALUES)}, rowtime AS valid_from, until AS valid_to
FROM v WHERE NOT ({' AND '.join(f'record.{v} IS NULL' for v in USER_VALUES)})
"""
