"""Listening analytics over the wide silver table.

Every job is a chain of aggregations on ``silver`` (and, where needed, the
conformed dimensions). Scale notes that apply throughout:

* Counts and distinct counts aggregate partially before the shuffle, so a hot
  episode or a shared account never reaches one task whole.
* Windows are only partitioned over rows that are already aggregated to one
  row per (entity, date): their size per partition is bounded by the number of
  dates in the data, not by traffic.
* Global windows (shares of a total, ranks of a top-k) run only over results
  whose size is fixed by the calendar or by k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions import is_listen
from eventmart.operators.ranking import top_k, top_k_per_group
from eventmart.operators.sessions import sessions
from eventmart.plans.gold import ltr_eligible


def _listens(silver: DataFrame) -> DataFrame:
    return silver.where(is_listen("event_type"))


def _count_type(t: str):
    return F.count_if(F.col("event_type") == t)


def _distinct_listeners():
    """Distinct users among play and complete rows of a group."""
    return F.count_distinct(F.when(is_listen("event_type"), F.col("user_id")))


def episode_lifetime_summary(silver_flagged: DataFrame) -> DataFrame:
    """One row per listened episode: lifetime counts, listeners and date range.

    ``silver_flagged`` is silver with the ``episode_known`` match flag.
    """
    return silver_flagged.groupBy("episode_id").agg(
        F.max("episode_title").alias("episode_title"),
        _count_type("play").alias("plays"),
        _count_type("complete").alias("completes"),
        _distinct_listeners().alias("listeners"),
        F.count("*").alias("events"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.max("episode_known").alias("in_catalogue"),
    )


def country_daily_listen_time(silver: DataFrame) -> DataFrame:
    """Per country and day: listens, listeners and reported listening seconds."""
    return (
        _listens(silver)
        .groupBy("country", "event_date")
        .agg(
            F.count("*").alias("listens"),
            F.count_distinct("user_id").alias("listeners"),
            F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("listen_seconds"),
        )
        .withColumn("avg_seconds_per_listener", F.col("listen_seconds") / F.col("listeners"))
    )


def podcast_catalogue_coverage(dim_episodes: DataFrame, silver: DataFrame) -> DataFrame:
    """Per show: catalogued, listened and never-listened episodes, and lengths."""
    listened = _listens(silver).select("episode_id").distinct().withColumn("listened", F.lit(True))
    length = F.col("episode_duration_seconds")
    return (
        dim_episodes.where(F.col("podcast_id").isNotNull())
        .join(listened, "episode_id", "left")
        .groupBy("podcast_id")
        .agg(
            F.count("*").alias("catalogue_episodes"),
            F.count_if(F.col("listened").isNotNull()).alias("listened_episodes"),
            F.avg(F.when(length > 0, length)).alias("avg_length_seconds"),
            F.count_if(length.isNull() | (length <= 0)).alias("invalid_length_episodes"),
        )
        .select(
            "podcast_id",
            "catalogue_episodes",
            "listened_episodes",
            (F.col("catalogue_episodes") - F.col("listened_episodes")).alias("never_listened"),
            "avg_length_seconds",
            "invalid_length_episodes",
        )
    )


def daily_active_listeners(silver: DataFrame) -> DataFrame:
    """Per day: active and listening users, events, plays and completes."""
    return silver.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("active_users"),
        _distinct_listeners().alias("listening_users"),
        F.count("*").alias("events"),
        _count_type("play").alias("plays"),
        _count_type("complete").alias("completes"),
    )


def _user_days(silver: DataFrame) -> DataFrame:
    return silver.select("user_id", "event_date").distinct()


def _calendar(user_days: DataFrame) -> DataFrame:
    """Every date from the earliest to the latest active date (one row each)."""
    span = user_days.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    return span.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))


def rolling_active_listeners(silver: DataFrame) -> DataFrame:
    """Daily, 7-day and 28-day distinct active users and stickiness, every date.

    A user active on day d and next active on day n counts towards a W-day
    window ending on dates d .. min(d + W - 1, n - 1); those ranges are disjoint
    per user, so the distinct count per date is a running sum of +1/-1 marks.
    The per-user window runs over one row per active day of that user.
    """
    ud = _user_days(silver)
    nxt = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    spans = ud.withColumn("next_date", nxt)

    def marks(width: int, name: str) -> DataFrame:
        last = F.date_add("event_date", width - 1)
        end = F.when(F.col("next_date").isNull(), last).otherwise(
            F.least(last, F.date_sub("next_date", 1))
        )
        return spans.select(
            F.explode(
                F.array(
                    F.struct(F.col("event_date").alias("d"), F.lit(1).alias("delta")),
                    F.struct(F.date_add(end, 1).alias("d"), F.lit(-1).alias("delta")),
                )
            ).alias("m")
        ).select(F.col("m.d").alias("event_date"), F.lit(name).alias("w"), F.col("m.delta").alias("delta"))

    deltas = (
        marks(1, "dau")
        .unionByName(marks(7, "wau"))
        .unionByName(marks(28, "mau"))
        .groupBy("event_date")
        .pivot("w", ["dau", "wau", "mau"])
        .agg(F.sum("delta"))
    )
    running = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    days = _calendar(ud).join(deltas, "event_date", "left")
    out = days.select(
        "event_date",
        *[
            F.sum(F.coalesce(F.col(c), F.lit(0))).over(running).cast("bigint").alias(c)
            for c in ("dau", "wau", "mau")
        ],
    )
    return out.withColumn("stickiness", F.try_divide(F.col("dau").cast("double"), F.col("mau")))


def episode_listen_through(silver: DataFrame) -> DataFrame:
    """Per episode: eligible completions, mean listen-through and full-listen share."""
    return ltr_eligible(silver).groupBy("episode_id").agg(
        F.max("episode_title").alias("episode_title"),
        F.count("*").alias("completions"),
        F.avg("rate").alias("avg_listen_through_rate"),
        F.avg((F.col("rate") >= 1.0).cast("double")).alias("full_listen_share"),
    )


def episode_completion_funnel(silver: DataFrame) -> DataFrame:
    """Per episode: players, completers and users who completed after first playing."""
    per_user = (
        _listens(silver)
        .groupBy("episode_id", "user_id")
        .agg(
            F.min(F.when(F.col("event_type") == "play", F.col("event_ts"))).alias("first_play"),
            F.max(F.when(F.col("event_type") == "complete", F.col("event_ts"))).alias("last_complete"),
        )
    )
    return (
        per_user.groupBy("episode_id")
        .agg(
            F.count_if(F.col("first_play").isNotNull()).alias("players"),
            F.count_if(F.col("last_complete").isNotNull()).alias("completers"),
            F.count_if(F.col("last_complete") >= F.col("first_play")).alias("completed_after_play"),
        )
        .withColumn(
            "completion_rate",
            F.try_divide(F.col("completed_after_play").cast("double"), F.col("players")),
        )
    )


def signup_cohort_retention(dim_users: DataFrame, silver: DataFrame) -> DataFrame:
    """Share of each signup month's users active in each calendar month."""
    cohorts = (
        dim_users.where(F.col("signup_date").isNotNull())
        .groupBy(F.trunc("signup_date", "month").alias("cohort_month"))
        .agg(F.count("*").alias("cohort_size"))
    )
    active = (
        silver.where(F.col("signup_date").isNotNull())
        .groupBy(
            F.trunc("signup_date", "month").alias("cohort_month"),
            F.trunc("event_date", "month").alias("activity_month"),
        )
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    return active.join(cohorts, "cohort_month").select(
        "cohort_month",
        "activity_month",
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning_daily(silver: DataFrame) -> DataFrame:
    """Per day: active users seen for the first time, and returning users."""
    ud = _user_days(silver)
    first = F.min("event_date").over(Window.partitionBy("user_id"))
    return (
        ud.withColumn("first_date", first)
        .groupBy("event_date")
        .agg(
            F.count_if(F.col("event_date") == F.col("first_date")).alias("new_users"),
            F.count_if(F.col("event_date") > F.col("first_date")).alias("returning_users"),
        )
    )


def hourly_listening_heatmap(silver: DataFrame) -> DataFrame:
    """Plays and listeners by UTC weekday (1 = Monday) and hour."""
    plays = silver.where(F.col("event_type") == "play")
    cells = plays.groupBy(
        (F.weekday("event_ts") + 1).alias("day_of_week"),
        F.hour("event_ts").alias("hour_of_day"),
    ).agg(F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners"))
    total = F.sum("plays").over(Window.partitionBy(F.lit(1)))
    return cells.withColumn("share", F.col("plays") / total)


def episode_release_first_week(silver: DataFrame) -> DataFrame:
    """Listens and listeners of each catalogued episode in its first seven days."""
    in_week = (
        is_listen("event_type")
        & (F.col("event_date") >= F.col("release_date"))
        & (F.col("event_date") <= F.date_add("release_date", 6))
    )
    return (
        silver.where(F.col("release_date").isNotNull())
        .groupBy("episode_id", "podcast_id", "release_date")
        .agg(
            F.count_if(in_week).alias("first_week_listens"),
            F.count_distinct(F.when(in_week, F.col("user_id"))).alias("first_week_listeners"),
            F.count_if(F.col("event_date") < F.col("release_date")).alias("pre_release_events"),
        )
    )


def trending_episodes(silver: DataFrame, min_plays: int = 10, k: int = 20) -> DataFrame:
    """Episodes whose plays grew most in the latest 7 days against the 7 before."""
    anchor = silver.agg(F.max("event_date")).scalar()
    plays = silver.where(
        (F.col("event_type") == "play") & (F.col("event_date") >= F.date_sub(anchor, 13))
    )
    this_week = F.col("event_date") >= F.date_sub(anchor, 6)
    weekly = plays.groupBy("episode_id").agg(
        F.count_if(this_week).alias("this_week"),
        F.count_if(~this_week).alias("last_week"),
    )
    growth = F.try_divide(
        (F.col("this_week") - F.col("last_week")).cast("double"), F.col("last_week")
    )
    candidates = weekly.where(F.col("this_week") >= min_plays).withColumn("growth", growth)
    ranked = top_k(
        candidates,
        [F.desc_nulls_first("growth"), F.desc("this_week"), F.asc("episode_id")],
        k,
        rank_col="rank",
    )
    return ranked.select("rank", "episode_id", "this_week", "last_week", "growth")


def podcast_country_share(silver: DataFrame) -> DataFrame:
    """Per show and country: listens, listeners and the country's share of the show."""
    cells = (
        _listens(silver)
        .groupBy("podcast_id", "country")
        .agg(F.count("*").alias("listens"), F.count_distinct("user_id").alias("listeners"))
    )
    show_total = F.sum("listens").over(Window.partitionBy("podcast_id"))
    return cells.withColumn("share", F.col("listens") / show_total)


def top_episodes_per_podcast(silver: DataFrame, k: int = 3) -> DataFrame:
    """For each show, its k most completed episodes."""
    per_episode = (
        silver.where((F.col("event_type") == "complete") & F.col("podcast_id").isNotNull())
        .groupBy("podcast_id", "episode_id")
        .agg(F.count("*").alias("completes"), F.count_distinct("user_id").alias("listeners"))
    )
    ranked = top_k_per_group(
        per_episode, ["podcast_id"], [F.desc("completes"), F.asc("episode_id")], k
    )
    return ranked.select("podcast_id", "rank", "episode_id", "completes", "listeners")


def user_first_listen(silver: DataFrame) -> DataFrame:
    """Each listener's first listen, its episode and days since signup."""
    first = (
        _listens(silver)
        .groupBy("user_id")
        .agg(
            F.min(F.struct("event_ts", "episode_id")).alias("first"),
            F.max("country").alias("country"),
            F.max("signup_date").alias("signup_date"),
        )
    )
    return first.select(
        "user_id",
        F.col("first.event_ts").alias("first_listen_ts"),
        F.col("first.episode_id").alias("first_episode_id"),
        "country",
        "signup_date",
        F.date_diff(F.to_date("first.event_ts"), "signup_date").alias("days_to_first_listen"),
    )


def podcast_daily_rollup(silver: DataFrame) -> DataFrame:
    """Per show and day: plays, completes, listeners, seconds and episodes."""
    listen = is_listen("event_type")
    return silver.groupBy("podcast_id", "event_date").agg(
        _count_type("play").alias("plays"),
        _count_type("complete").alias("completes"),
        _distinct_listeners().alias("listeners"),
        F.coalesce(F.sum(F.when(listen, F.col("duration"))), F.lit(0))
        .cast("bigint")
        .alias("listen_seconds"),
        F.count_distinct("episode_id").alias("episodes"),
    )


def episode_daily_anomalies(
    episode_daily: DataFrame, baseline_days: int = 28, min_plays: int = 20, min_z: float = 3.0
) -> DataFrame:
    """Episode-days whose plays jump far above the episode's trailing level.

    The baseline is the previous ``baseline_days`` dates, missing dates counting
    0. Sums of plays and squared plays over a date-range window give the mean and
    population standard deviation exactly (integer arithmetic for the variance
    numerator, so a flat baseline has stddev exactly 0).
    """
    daily = episode_daily.groupBy("episode_id", "event_date").agg(
        F.sum("play_count").cast("bigint").alias("plays")
    )
    day_no = F.unix_date("event_date")
    w = Window.partitionBy("episode_id").orderBy(day_no).rangeBetween(-baseline_days, -1)
    n = baseline_days
    s = F.coalesce(F.sum("plays").over(w), F.lit(0))
    sq = F.coalesce(F.sum(F.col("plays") * F.col("plays")).over(w), F.lit(0))
    stats = daily.withColumn("s", s).withColumn("sq", sq)
    spread = F.col("sq") * n - F.col("s") * F.col("s")
    mean = F.col("s") / n
    std = F.sqrt(spread.cast("double")) / n
    scored = stats.select(
        "episode_id",
        "event_date",
        "plays",
        mean.alias("baseline_mean"),
        std.alias("baseline_stddev"),
        F.when(spread > 0, (F.col("plays") - mean) / std).alias("z"),
        spread.alias("spread"),
    )
    flagged = (F.col("z") >= min_z) | ((F.col("spread") == 0) & (F.col("plays") > F.col("baseline_mean")))
    return scored.where((F.col("plays") >= min_plays) & flagged).drop("spread")


def approx_episode_daily_listeners(silver: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per episode and day: exact listens and an HLL estimate of distinct listeners.

    The DataSketches HLL sketch is exact for small sets and about 1.6% relative
    error at this precision for large ones, with a few KB per group at most.
    """
    return (
        _listens(silver)
        .groupBy("episode_id", "event_date")
        .agg(
            F.count("*").alias("listens"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("listeners_estimate"),
        )
    )


def ltr_percentiles_by_country(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per country: eligible completions and estimated 10th, 50th, 90th percentile LTR."""
    q = F.percentile_approx("rate", [0.1, 0.5, 0.9], accuracy)
    return (
        ltr_eligible(silver)
        .groupBy("country")
        .agg(F.count("*").alias("completions"), q.alias("p"))
        .select(
            "country",
            "completions",
            F.col("p")[0].alias("p10"),
            F.col("p")[1].alias("p50"),
            F.col("p")[2].alias("p90"),
        )
    )


def heavy_hitter_episodes(silver: DataFrame, k: int = 20, max_items_tracked: int = 10000) -> DataFrame:
    """The k most played episodes, from one bounded-memory frequent-items pass.

    Each task keeps a frequent-items sketch of at most ``max_items_tracked``
    counters; sketches merge in the final aggregate.
    """
    plays = silver.where(F.col("event_type") == "play").select("episode_id")
    top = plays.agg(
        F.call_function("approx_top_k", F.col("episode_id"), F.lit(k), F.lit(max_items_tracked)).alias("top")
    )
    items = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("episode_id"), F.col("t.count").cast("bigint").alias("plays_estimate")
    )
    return items.orderBy(F.desc("plays_estimate"), F.asc("episode_id"))


def sampled_event_audit(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of silver events.

    Each row is kept when a seeded hash of its event key falls below
    ``fraction``, so the choice is independent per row and does not depend on
    partitioning or row order.
    """
    h = F.xxhash64("user_id", "episode_id", "event_type", "event_ts", F.lit(seed))
    unit = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return silver.where(unit < fraction).select(
        "user_id",
        "episode_id",
        "event_type",
        "event_ts",
        "event_date",
        "duration",
        "country",
        "episode_title",
        "_source_file",
    )


def session_summary_daily(silver: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Per day of session start: sessions, users, mean events and mean length."""
    s = sessions(silver.select("user_id", "event_ts", "episode_id"), gap_seconds=gap_seconds)
    length = F.unix_micros("session_end") - F.unix_micros("session_start")
    return s.groupBy(F.to_date("session_start").alias("session_date")).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.avg("events").alias("avg_events"),
        F.avg(length / 1_000_000).alias("avg_length_seconds"),
        F.count_if(F.col("episodes") >= 2).alias("multi_episode_sessions"),
    )
