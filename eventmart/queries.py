"""Every job as a function of (spark, folder) returning a DataFrame.

``folder`` holds the landed tables as Parquet (``listen_events``, ``users``,
``episodes`` and ``raw_lines``). Each function pins the session to UTC, reads
what it needs and returns a lazy DataFrame; jobs that persist tables write under
a fresh folder inside the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.joins import row_bound
from eventmart.plans import (
    analytics,
    churn,
    concurrency,
    forecast,
    gold,
    incremental,
    models,
    quality,
    refresh,
    reports,
    retention,
    silver,
    transitions,
)
from eventmart.session import new_run_dir, use_utc
from eventmart.sources.tables import (
    Bronze,
    Warehouse,
    create_namespaces,
    read_bronze,
    read_raw_lines,
    read_table,
    replace_table,
)


def _bronze(spark: SparkSession, folder: str) -> Bronze:
    use_utc(spark)
    return read_bronze(spark, folder)


def silver_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, deduplicated, enriched events: the rows of the wide silver table."""
    b = _bronze(spark, folder)
    return silver.build_silver(b.events, b.users, b.episodes)


def _write(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Write declared tables, replacing their rows; return the first as stored."""
    wh = Warehouse.isolated(new_run_dir(spark, "build"))
    create_namespaces(spark, wh)
    for name, rows in tables.items():
        replace_table(rows, wh, name)
    first, rows = next(iter(tables.items()))
    return read_table(spark, wh, first).select(rows.columns)


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver by event date and, in the same run, its quarantine; return silver."""
    return _write(spark, {
        "silver_events": silver_events(spark, folder), "silver_events_rejected": events_quarantine(spark, folder),
    })


def build_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table and return it."""
    return _write(spark, {"silver_events_rejected": events_quarantine(spark, folder)})


def build_episode_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Write the episode-day mart by date and return it."""
    return _write(spark, {"gold_episode_daily": gold_episode_daily(spark, folder)})


def build_user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Write the user engagement mart and return it."""
    return _write(spark, {"gold_user_engagement": gold_user_engagement(spark, folder)})


def build_country_ltr(spark: SparkSession, folder: str) -> DataFrame:
    """Write the country listen-through mart and return it."""
    return _write(spark, {"gold_country_ltr": gold_country_ltr(spark, folder)})


def events_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid landed event with the rules it broke."""
    b = _bronze(spark, folder)
    return silver.quarantine(b.events)


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per user id, latest landing winning."""
    b = _bronze(spark, folder)
    return silver.dim_users(b.users)


def dim_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per episode id, latest landing winning."""
    b = _bronze(spark, folder)
    return silver.dim_episodes(b.episodes)


def gold_episode_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily plays, completes and mean duration per episode."""
    b = _bronze(spark, folder)
    return gold.episode_daily_of_events(
        silver.dedup_landed(b.events), silver.dim_episodes(b.episodes), row_bound(b.episodes)
    )


def _user_engagement(spark: SparkSession, folder: str, exact: bool = False) -> DataFrame:
    b = _bronze(spark, folder)
    return gold.user_engagement_of_events(
        silver.dedup_landed(b.events), silver.dim_users(b.users), row_bound(b.users), exact=exact
    )


def gold_user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user listen events, mean duration and estimated distinct episodes."""
    return _user_engagement(spark, folder)


def gold_user_engagement_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user summary with the exact distinct-episode count."""
    return _user_engagement(spark, folder, exact=True)


def gold_country_ltr(spark: SparkSession, folder: str) -> DataFrame:
    """Mean listen-through rate of eligible completes per country."""
    return gold.country_ltr(silver_events(spark, folder))


def top_episodes_last_7_days(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 episodes by completions over the 8 dates ending at the latest date."""
    return reports.top_episodes(gold_episode_daily(spark, folder))


def country_ltr_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Countries ranked by rounded listen-through percentage."""
    return reports.country_ranking(gold_country_ltr(spark, folder))


def super_listener_days(spark: SparkSession, folder: str) -> DataFrame:
    """User-days with at least three distinct played or completed episodes."""
    return reports.super_listener_days(silver_events(spark, folder))


def super_listeners_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of users with at least one super-listener day."""
    return reports.super_listeners_count(silver_events(spark, folder))


def super_listeners_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Super listeners, listening users and share per country."""
    return reports.super_listeners_by_country(silver_events(spark, folder))


def heavy_listeners_top(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 users with the most listen events."""
    return reports.heavy_listeners(gold_user_engagement_exact(spark, folder))


def top_episodes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, the three most completed episodes."""
    return reports.top_episodes_per_day(gold_episode_daily(spark, folder))


def _silver_flagged(spark: SparkSession, folder: str) -> DataFrame:
    b = _bronze(spark, folder)
    return silver.build_silver(b.events, b.users, b.episodes, match_flags=True)


def episode_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime plays, completes, listeners and dates per listened episode."""
    return analytics.episode_lifetime_summary(_silver_flagged(spark, folder))


def country_daily_listen_time(spark: SparkSession, folder: str) -> DataFrame:
    """Listens, listeners and reported seconds per country and day."""
    return analytics.country_daily_listen_time(silver_events(spark, folder))


def podcast_catalogue_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogued versus listened episodes per show."""
    b = _bronze(spark, folder)
    s = silver.build_silver(b.events, b.users, b.episodes)
    return analytics.podcast_catalogue_coverage(silver.dim_episodes(b.episodes), s)


def daily_active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Daily active and listening users, events, plays and completes."""
    return analytics.daily_active_listeners(silver_events(spark, folder))


def rolling_active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, weekly and 28-day active users and stickiness for every date."""
    return analytics.rolling_active_listeners(silver_events(spark, folder))


def episode_listen_through(spark: SparkSession, folder: str) -> DataFrame:
    """Listen-through rate per episode."""
    return analytics.episode_listen_through(silver_events(spark, folder))


def episode_completion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Players, completers and completions after play per episode."""
    return analytics.episode_completion_funnel(silver_events(spark, folder))


def episode_retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners who got as far as each tenth of an episode's length."""
    return retention.episode_retention_curve(silver_events(spark, folder))


def next_episode_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """What listeners play next after each episode."""
    return transitions.next_episode_transitions(silver_events(spark, folder))


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of signup cohorts."""
    b = _bronze(spark, folder)
    s = silver.build_silver(b.events, b.users, b.episodes)
    return analytics.signup_cohort_retention(silver.dim_users(b.users), s)


def new_vs_returning_daily(spark: SparkSession, folder: str) -> DataFrame:
    """First-time versus returning active users per day."""
    return analytics.new_vs_returning_daily(silver_events(spark, folder))


def hourly_listening_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners by UTC weekday and hour."""
    return analytics.hourly_listening_heatmap(silver_events(spark, folder))


def episode_release_first_week(spark: SparkSession, folder: str) -> DataFrame:
    """Listens in each episode's first seven days after release."""
    return analytics.episode_release_first_week(silver_events(spark, folder))


def trending_episodes_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes with the strongest growth in plays, latest week over the week before."""
    return analytics.trending_episodes(silver_events(spark, folder))


def podcast_country_share(spark: SparkSession, folder: str) -> DataFrame:
    """Listens per show and country, and the country's share of the show."""
    return analytics.podcast_country_share(silver_events(spark, folder))


def top_episodes_per_podcast(spark: SparkSession, folder: str) -> DataFrame:
    """Each show's three most completed episodes."""
    return analytics.top_episodes_per_podcast(silver_events(spark, folder))


def user_first_listen(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's first listen and days since signup."""
    return analytics.user_first_listen(silver_events(spark, folder))


def podcast_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily plays, completes, listeners, seconds and episodes per show."""
    return analytics.podcast_daily_rollup(silver_events(spark, folder))


def episode_daily_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Episode-days with plays far above their trailing four-week level."""
    return analytics.episode_daily_anomalies(gold_episode_daily(spark, folder))


def approx_episode_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listeners per episode and day."""
    return analytics.approx_episode_daily_listeners(silver_events(spark, folder))


def ltr_percentiles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 10th, 50th and 90th percentile listen-through rate per country."""
    return analytics.ltr_percentiles_by_country(silver_events(spark, folder))


def heavy_hitter_episodes_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Most played episodes from a bounded-memory sketch."""
    return analytics.heavy_hitter_episodes(silver_events(spark, folder))


def sampled_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 1% sample of silver events."""
    return analytics.sampled_event_audit(silver_events(spark, folder))


def session_summary_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily listening-session statistics (30-minute inactivity gap)."""
    return analytics.session_summary_daily(silver_events(spark, folder))


def silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Conservation check of one silver build."""
    b = _bronze(spark, folder)
    flagged = silver.build_silver(b.events, b.users, b.episodes, match_flags=True)
    return quality.silver_reconciliation(b.events, flagged)


def layer_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the bronze feeds and the silver outputs."""
    b = _bronze(spark, folder)
    return quality.layer_row_audit(
        {
            "bronze_users": b.users,
            "bronze_episodes": b.episodes,
            "bronze_events": b.events,
            "silver_events": silver.build_silver(b.events, b.users, b.episodes),
            "silver_events_rejected": silver.quarantine(b.events),
        }
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs, min, max and distinct values per column of the landed events."""
    return quality.column_profile(_bronze(spark, folder).events)


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per landing date and broken rule."""
    return quality.reject_reason_summary(_bronze(spark, folder).events)


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated events per landed file: exact copies, redeliveries, conflicts."""
    return quality.duplicate_event_report(_bronze(spark, folder).events)


def unknown_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows with ids missing from the dimension feeds, per day."""
    return quality.unknown_reference_report(_silver_flagged(spark, folder))


def user_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose landed rows disagree on country."""
    b = _bronze(spark, folder)
    return quality.user_country_conflicts(b.users, silver.dim_users(b.users))


def user_country_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of each user's country across landings."""
    return quality.user_country_history(_bronze(spark, folder).users)


def file_lineage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed event file: rows, rejects, survivors, repeats and time range."""
    b = _bronze(spark, folder)
    return quality.file_lineage_summary(b.events, silver.build_silver(b.events, b.users, b.episodes))


def episode_catalog_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows with problems that would silently become NULL downstream."""
    return quality.episode_catalog_issues(_bronze(spark, folder).episodes)


def daily_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Feed health per landing day."""
    b = _bronze(spark, folder)
    flagged = silver.build_silver(b.events, b.users, b.episodes, match_flags=True)
    return quality.daily_quality_scorecard(b.events, flagged)


def near_valid_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected event types that differ from a valid one only by case or spaces."""
    return quality.near_valid_event_types(_bronze(spark, folder).events)


def users_feed_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Problems in the users feed by kind."""
    return quality.users_feed_issues(_bronze(spark, folder).users)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """On-time, late and early-landed rows per event date."""
    return quality.late_arrival_report(_bronze(spark, folder).events)


def _landing_run(spark: SparkSession) -> Warehouse:
    return Warehouse.isolated(new_run_dir(spark, "landing"))


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver, quarantine and the three marts; return their row counts."""
    b = _bronze(spark, folder)
    counts, _ = refresh.full_refresh(spark, b, Warehouse.isolated(new_run_dir(spark, "refresh")))
    return counts


def _fresh_warehouse(spark: SparkSession, folder: str, build_layers: bool = True) -> Warehouse:
    wh = Warehouse.isolated(new_run_dir(spark, "incremental"))
    create_namespaces(spark, wh)
    incremental.initialize(spark, _bronze(spark, folder), wh, build_layers=build_layers)
    return wh


def _drops(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_lines(spark, folder)


def erase_listeners(spark: SparkSession, folder: str, user_ids: tuple[str, ...] = ("user_3",)) -> DataFrame:
    """Erase listeners from every stored layer; return what each table lost and kept."""
    return incremental.erase_listeners(spark, _fresh_warehouse(spark, folder), list(user_ids))


def peak_concurrent_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Most listens in progress at one moment of each day, and the first such moment."""
    return concurrency.peak_concurrent_listens(silver_events(spark, folder))


def reprocess_event_dates(
    spark: SparkSession, folder: str, from_date: str = "2024-03-01", to_date: str = "2024-03-07"
) -> DataFrame:
    """Rebuild silver and the episode-day mart for a date range; return its silver rows."""
    wh = _fresh_warehouse(spark, folder)
    return incremental.reprocess_dates(spark, wh, from_date, to_date)


def completion_propensity_model(spark: SparkSession, folder: str, cutoff: str = "2024-03-18") -> DataFrame:
    """Train the completion model before ``cutoff``; return the scored later plays."""
    s = silver_events(spark, folder)
    result = models.completion_propensity(s, cutoff, model_dir=new_run_dir(spark, "propensity"))
    return result.scored


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Repair quarantined event types, merge the rows that now pass into silver;
    return those rows."""
    wh = _fresh_warehouse(spark, folder)
    return incremental.replay_quarantine(spark, wh)


def daily_plays_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fourteen-day plays forecast per show with weekly seasonality."""
    return forecast.daily_plays_forecast(silver_events(spark, folder))


def listener_churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk that each listener active at the latest date stops for two weeks."""
    return churn.listener_churn_risk(silver_events(spark, folder)).scored
