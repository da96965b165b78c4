"""How the site is used: pages, steps between them, open sessions, and users who return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwise.config import SessionSettings
from gapwise.operators.decode import RECORD_ID
from gapwise.operators.sessions import bucket_of

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def page_transitions(events: DataFrame, settings: SessionSettings = SessionSettings()) -> DataFrame:
    """How often users go from one page straight to the next within a session.

    ``events`` are typed events, copies of a record included; those count once.
    Two neighbouring events of a user share a session when they are at most a
    gap apart, so no session has to be built.  Events are dealt by user and time
    bucket, which splits a busy user.  Those at the start of a bucket also go to
    the bucket before, where they only serve as the next page.
    """
    gap = settings.gap_ms
    width = max(settings.bucket_ms, gap)
    ms = F.col("timestamp_ms")
    bucket = bucket_of(ms, width).cast("bigint")
    own = F.struct(bucket.alias("_bucket"), F.lit(True).alias("_own"))
    before = F.struct((bucket - 1).alias("_bucket"), F.lit(False).alias("_own"))
    places = F.when(F.pmod(ms, F.lit(width)) < gap, F.array(own, before)).otherwise(F.array(own))
    placed = events.select("user_id", "timestamp_ms", *RECORD_ID, "url", F.inline(places))
    placed = placed.repartition("user_id", "_bucket").distinct()
    order = Window.partitionBy("user_id", "_bucket").orderBy("timestamp_ms", *RECORD_ID)
    steps = placed.select(
        "user_id",
        "_own",
        F.col("url").alias("from_url"),
        F.lead("url").over(order).alias("to_url"),
        (F.lead("timestamp_ms").over(order) - ms).alias("_pause"),
    ).where(F.col("_own") & (F.col("_pause") <= gap))
    return steps.groupBy("from_url", "to_url").agg(
        F.count("*").alias("transitions"), F.count_distinct("user_id").alias("users")
    )


def page_engagement(events: DataFrame, settings: SessionSettings = SessionSettings()) -> DataFrame:
    """For each page, its views and users, the sessions it opens, ends or makes up alone, and the time spent on it.

    ``events`` are typed events, copies of a record included; those count once.
    An event opens a session when no earlier one of its user lies within the gap,
    and ends it when no later one does.  As in :func:`page_transitions`, events
    are dealt by user and time bucket.  Those near an edge also go to the bucket
    beyond it, where they only serve as neighbours.
    """
    gap = settings.gap_ms
    width = max(settings.bucket_ms, gap)
    ms = F.col("timestamp_ms")
    bucket, place = bucket_of(ms, width).cast("bigint"), F.pmod(ms, F.lit(width))
    steps = F.array(F.lit(0), F.when(place < gap, -1), F.when(place >= width - gap, 1))
    placed = events.select("user_id", "timestamp_ms", *RECORD_ID, "url", bucket.alias("_home"), F.explode(F.array_compact(steps)).alias("_step"))
    placed = placed.withColumn("_bucket", F.col("_home") + F.col("_step")).repartition("user_id", "_bucket").distinct()
    order = Window.partitionBy("user_id", "_bucket").orderBy("timestamp_ms", *RECORD_ID)
    before, after = ms - F.lag("timestamp_ms").over(order), F.lead("timestamp_ms").over(order) - ms
    views = placed.select(
        "user_id",
        "url",
        "_step",
        (F.coalesce(before, F.lit(gap + 1)) > gap).alias("_opens"),
        (F.coalesce(after, F.lit(gap + 1)) > gap).alias("_ends"),
        after.alias("_pause"),
    ).where("_step = 0")
    # One row per page and user first, which spreads a popular page over many tasks.
    by_user = views.groupBy("url", "user_id").agg(
        F.count("*").alias("views"),
        F.count_if("_opens").alias("entries"),
        F.count_if("_ends").alias("exits"),
        F.count_if(F.col("_opens") & F.col("_ends")).alias("bounces"),
        F.sum(F.when(F.col("_ends"), 0).otherwise(F.col("_pause"))).alias("viewing_ms"),
    )
    total = [F.sum(c).alias(c) for c in ("views", "entries", "exits", "bounces", "viewing_ms")]
    return by_user.groupBy("url").agg(total[0], F.count("*").alias("users"), *total[1:])


def user_retention(events: DataFrame) -> DataFrame:
    """How many of the users who first came on a UTC day were active again so many days later.

    Each user counts once per day, so copies of a record change nothing.  Days
    on which no user of the cohort was active have no row.
    """
    day = bucket_of(F.col("timestamp_ms"), DAY_MS).cast("int")
    days = events.select("user_id", day.alias("_day")).distinct()
    first = F.min("_day").over(Window.partitionBy("user_id"))
    active = days.select(first.alias("_first"), (F.col("_day") - first).alias("days_after")).groupBy("_first", "days_after").agg(F.count("*").alias("active_users"))
    size = F.max(F.when(F.col("days_after") == 0, F.col("active_users"))).over(Window.partitionBy("_first"))
    return active.select(F.date_from_unix_date("_first").alias("cohort_day"), "days_after", "active_users", size.alias("cohort_size"))


def peak_open_sessions(sessions: DataFrame) -> DataFrame:
    """For each UTC hour with an open session, the most open at one moment and how many began.

    A session is open from its start up to, but not at, its end.  Openings and
    closings are summed per millisecond before an hour's running total, so the
    rows of an hour are bounded by its length.
    """
    hours = F.sequence(
        bucket_of(F.col("start_ms"), HOUR_MS).cast("bigint"), bucket_of(F.col("end_ms") - 1, HOUR_MS).cast("bigint")
    )
    open_in = sessions.select("start_ms", "end_ms", F.explode(hours).alias("_hour"))
    hour_start = F.col("_hour") * HOUR_MS
    opening = F.struct(
        F.greatest("start_ms", hour_start).alias("at"),
        F.lit(1).alias("change"),
        (F.col("start_ms") >= hour_start).cast("int").alias("started"),
    )
    closing = F.struct(F.col("end_ms").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started"))
    moments = open_in.select("_hour", F.inline(F.array(opening, closing))).groupBy("_hour", "at")
    moments = moments.agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    so_far = Window.partitionBy("_hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        moments.withColumn("open", F.sum("change").over(so_far))
        .groupBy("_hour")
        .agg(F.max("open").alias("peak_open"), F.sum("started").alias("sessions_started"))
        .select(F.timestamp_millis(hour_start).alias("hour_start"), "peak_open", "sessions_started")
    )
