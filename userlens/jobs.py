"""Runnable jobs: one function per report, each taking (spark, base_dir).

``base_dir`` is a folder holding ``accounts.parquet``,
``profile_changes.parquet`` and ``activity.parquet``.  Every job reads
the raw tables it needs, applies the shared ingestion rules and returns
the report as a DataFrame; jobs that maintain stored tables write them
under the session's shared work folder (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from userlens.plans import (access, accounts, activity, approx, attribution, devices, duplicates, engagement, identity, ingest, interests,
                            models, persons, profile_reports, profiles, referrals, refunds, release, search, sequences, sessions,
                            similarity, snapshots, stored, takeovers)
from userlens.session import job_dir, work_dir
from userlens.sources import read_accounts, read_activity, read_profile_changes
from userlens.sources.schemas import PROFILE_FIELDS
from userlens.streaming import aggregates as stream_aggregates
from userlens.streaming import ingest as stream_ingest
from userlens.streaming import profiles as stream_profiles
from userlens.streaming import sessions as stream_sessions


def _clean_events(spark: SparkSession, base_dir: str, *columns: str, dedup: bool = True) -> DataFrame:
    """The clean events, with the named columns only, or all."""
    return ingest.clean_activity(read_activity(spark, base_dir), dedup=dedup, columns=columns or ingest.ACTIVITY_COLUMNS)


def _accepted(spark: SparkSession, base_dir: str, *columns: str, dedup: bool = True) -> DataFrame:
    """The accepted changes, with the named columns only, or all."""
    return ingest.accepted_changes(read_profile_changes(spark, base_dir), dedup=dedup,
                                   columns=columns or ingest.CHANGE_COLUMNS)


def _current(spark: SparkSession, base_dir: str, *fields: str) -> DataFrame:
    """The current profiles, with the named fields only, or all."""
    return profiles.current_profiles(_accepted(spark, base_dir, "user_id", "changed_at", *(fields or PROFILE_FIELDS), dedup=False))


def _normalized(spark: SparkSession, base_dir: str, *fields: str) -> DataFrame:
    return profiles.normalize_profiles(_current(spark, base_dir, *fields))


# --- profile state -----------------------------------------------------------

def current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profile of every user: the latest accepted change wins, deletes remove."""
    return _current(spark, base_dir)


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version history with validity intervals, one row per accepted change."""
    return profiles.profile_history(_accepted(spark, base_dir,
        "address", "birth_date", "change_id", "changed_at", "country", "display_name", "email", "op", "tags", "user_id"))


def profiles_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles as they stood at 2025-04-01 00:00 UTC by event time."""
    return profiles.profiles_as_of(_accepted(spark, base_dir, dedup=False))


def profile_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users added, removed and changed between 2025-04-01 and now."""
    return profiles.snapshot_diff(_accepted(spark, base_dir, dedup=False))


def normalize_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profiles with standardized e-mail, name, country, birth date and tags."""
    return _normalized(spark, base_dir)


def deleted_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose profile is currently deleted, with when and after how many upserts."""
    return profiles.deleted_profiles(_accepted(spark, base_dir, "changed_at", "op", "user_id"), read_accounts(spark, base_dir))


def orphan_profile_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with accepted profile changes but no account."""
    return profiles.orphan_profile_users(_accepted(spark, base_dir,
        "change_id", "changed_at", "op", "user_id"), read_accounts(spark, base_dir))


def accounts_without_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts without a current profile: never had one, or deleted it."""
    return profiles.accounts_without_profile(read_accounts(spark, base_dir), _accepted(spark, base_dir, "changed_at", "op", "user_id", dedup=False))


# --- ingestion -------------------------------------------------------------------

def ingest_profile_changes_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted change records, one per change_id (the clean change table's content)."""
    return _accepted(spark, base_dir)


def quarantine_profile_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected change records, once each, with the reason."""
    return ingest.rejected_changes(read_profile_changes(spark, base_dir))


# --- activity reports --------------------------------------------------------------

def ingest_activity_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events, one per activity_id (the clean event table's content)."""
    return _clean_events(spark, base_dir)


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user behaviour totals over all activity."""
    return activity.user_activity_summary(_clean_events(spark, base_dir,
        "activity_id", "amount", "device", "kind", "session_id", "ts", "user_id"))


def daily_kind_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily events and distinct users per normalized event kind."""
    return activity.daily_kind_counts(_clean_events(spark, base_dir, "kind", "ts", "user_id"))


def purchase_revenue_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily purchases, refunds and net revenue."""
    return activity.purchase_revenue_daily(_clean_events(spark, base_dir, "amount", "kind", "ts"))


def top_spenders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 users with the highest net purchase amount."""
    return activity.top_spenders(_clean_events(spark, base_dir, "amount", "kind", "ts", "user_id"))


def top_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site sections ranked by page views, with visitors."""
    return activity.top_sections(_clean_events(spark, base_dir, "kind", "path", "ts", "user_id"))


def error_rate_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily error rate per device."""
    return activity.error_rate_by_device(_clean_events(spark, base_dir, "device", "kind", "ts"))


def clock_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that arrived before their device time, per device."""
    return activity.clock_skew_report(_clean_events(spark, base_dir, "device", "received_at", "ts"))


def late_activity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event day, how many events arrived over an hour late and how late."""
    return activity.late_activity_report(_clean_events(spark, base_dir, "received_at", "ts"))


def bot_suspects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with at least 60 events in one clock minute."""
    return activity.bot_suspects(_clean_events(spark, base_dir, "ts", "user_id"))


def hot_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users owning at least one percent of all events."""
    return activity.hot_users(_clean_events(spark, base_dir, "ts", "user_id"))


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active users, events and anonymous events."""
    return activity.daily_active_users(_clean_events(spark, base_dir, "ts", "user_id"))


def device_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices per user and the one used most."""
    return activity.device_mix(_clean_events(spark, base_dir, "device", "ts", "user_id"))


# --- sessions and engagement ---------------------------------------------------------

def sessionize_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per client session id."""
    return sessions.sessionize_by_id(_clean_events(spark, base_dir,
                                                   "activity_id", "device", "kind", "session_id", "ts", "user_id"))


def sessionize_by_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user sessions split by 30 minutes of inactivity."""
    return sessions.sessionize_by_gap(_clean_events(spark, base_dir, "ts", "user_id"))


def inter_session_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and longest time away between a user's sessions."""
    return sessions.inter_session_gaps(sessions.sessionize_by_gap(_clean_events(spark, base_dir, "ts", "user_id")))


def session_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product view, cart, checkout, purchase funnel over client sessions."""
    return sessions.session_funnel(_clean_events(spark, base_dir, dedup=False))


def anonymous_session_stitching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute anonymous events to the single known user of their session."""
    return sessions.anonymous_session_stitching(_clean_events(spark, base_dir),
                                                _clean_events(spark, base_dir, dedup=False))


def rolling_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users per date, with stickiness."""
    return engagement.rolling_active_users(_clean_events(spark, base_dir, dedup=False))


def first_seen_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly retention by the week users were first seen."""
    return engagement.first_seen_cohort_retention(_clean_events(spark, base_dir, dedup=False))


def activity_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest run of consecutive active days per user."""
    return engagement.activity_streaks(_clean_events(spark, base_dir, dedup=False))


# --- accounts -------------------------------------------------------------------------

def accounts_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts by plan, status and signup channel."""
    return accounts.accounts_overview(read_accounts(spark, base_dir))


def signup_channel_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per signup channel: accounts, active accounts and buyers."""
    return accounts.signup_channel_conversion(read_accounts(spark, base_dir),
                                              _clean_events(spark, base_dir, dedup=False))


def plan_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net purchase revenue per subscription plan."""
    return accounts.plan_revenue(read_accounts(spark, base_dir), _clean_events(spark, base_dir,
                                                                               "amount", "kind", "ts", "user_id"))


def dormant_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active accounts without activity in the last 30 days of the data period."""
    return accounts.dormant_accounts(read_accounts(spark, base_dir), _clean_events(spark, base_dir, dedup=False))


def inactive_status_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity by suspended and closed accounts."""
    return accounts.inactive_status_activity(read_accounts(spark, base_dir), _clean_events(spark, base_dir,
                                                                                           "kind", "ts", "user_id"))


def user_profile_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assembled view: account, current profile and activity totals per account."""
    return accounts.user_profile_view(read_accounts(spark, base_dir), _current(spark, base_dir),
                                      activity.user_activity_summary(_clean_events(spark, base_dir,
        "activity_id", "amount", "device", "kind", "session_id", "ts", "user_id")))


def revenue_by_country_at_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net purchase revenue per country the buyer's profile held at purchase time."""
    return accounts.revenue_by_country_at_event_time(_clean_events(spark, base_dir, "amount", "kind", "ts", "user_id"),
                                                     _accepted(spark, base_dir, dedup=False))


# --- profile reports ----------------------------------------------------------------------

def profile_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of normalized profiles filling each field."""
    return profile_reports.profile_completeness(_normalized(spark, base_dir))


def profile_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profiles breaking each data-quality rule."""
    return profile_reports.profile_rule_violations(_current(spark, base_dir))


def shared_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized e-mail addresses held by more than one profile."""
    return profile_reports.shared_emails(_normalized(spark, base_dir, "email"))


def tag_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interest tags ranked by the profiles carrying them."""
    return profile_reports.tag_popularity(_normalized(spark, base_dir, "tags"))


def age_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles per age band at the end of the data period."""
    return profile_reports.age_bands(_normalized(spark, base_dir, "birth_date"))


def profiles_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles per normalized country, with those of active accounts."""
    return profile_reports.profiles_by_country(_normalized(spark, base_dir, "country"), read_accounts(spark, base_dir))


def email_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail address changes across each user's upserts."""
    return profile_reports.email_change_log(_accepted(spark, base_dir,
                                                      "change_id", "changed_at", "email", "op", "user_id"))


def country_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves of users between countries in event-time order."""
    return profile_reports.country_moves(_accepted(spark, base_dir,
                                                   "change_id", "changed_at", "country", "op", "user_id"))


def profile_changes_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily accepted changes per source: upserts, deletes, users and late arrivals."""
    return profile_reports.profile_changes_daily(_accepted(spark, base_dir,
                                                           "changed_at", "op", "received_at", "source", "user_id"))


def change_latency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: how late accepted changes arrive."""
    return profile_reports.change_latency_report(_accepted(spark, base_dir,
                                                           "changed_at", "op", "received_at", "user_id"))


def frequent_profile_changers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users changing their profile at least 20 times on one day."""
    return profile_reports.frequent_profile_changers(_accepted(spark, base_dir,
                                                               "changed_at", "op", "source", "user_id"))


def pseudonymize_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysis copy of profiles without direct personal data."""
    return profile_reports.pseudonymize_profiles(_normalized(spark, base_dir, "email", "birth_date", "country", "tags"))


# --- graphs -------------------------------------------------------------------------------

def referral_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: the founding account of its referral chain, depth, cycle flag."""
    return referrals.referral_roots(read_accounts(spark, base_dir))


def referral_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per referring account: direct and total accounts brought in."""
    return referrals.referral_reach(read_accounts(spark, base_dir))


def referral_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank influence of every account in the referral graph."""
    return referrals.referral_influence(read_accounts(spark, base_dir))


def identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of user ids linked by a shared normalized e-mail or session."""
    return identity.identity_clusters(_normalized(spark, base_dir, "email"), _clean_events(spark, base_dir, dedup=False))


# --- stored tables ---------------------------------------------------------------------------

def ingest_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean event table (and quarantine) under the work folder; return it read back."""
    clean, _ = stored.write_clean_activity(read_activity(spark, base_dir), job_dir(spark, "ingest_activity", base_dir))
    return clean


def ingest_profile_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean change table (and quarantine) under the work folder; return it read back."""
    clean, _ = stored.write_clean_changes(read_profile_changes(spark, base_dir),
                                          job_dir(spark, "ingest_profile_changes", base_dir))
    return clean


def merge_profile_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert daily arrival batches into a stored profile table; return the final table."""
    return stored.replay_profile_batches(read_profile_changes(spark, base_dir),
                                         job_dir(spark, "merge_profile_batches", base_dir))


def scd2_profile_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge daily arrival batches into a stored version-history table; return the final table."""
    return stored.replay_history_batches(read_profile_changes(spark, base_dir),
                                         job_dir(spark, "scd2_profile_merge", base_dir))


def export_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish normalized profiles partitioned by country; return the published rows."""
    root = job_dir(spark, "export_profiles", base_dir)
    return stored.publish_profiles(_normalized(spark, base_dir), root)


def erase_deleted_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the ingested clean events without users whose profile is deleted; return the remaining events."""
    deleted = profiles.deleted_profiles(_accepted(spark, base_dir, "changed_at", "op", "user_id"), read_accounts(spark, base_dir))
    remaining, _ = stored.erase_users(read_activity(spark, base_dir), deleted,
                                      job_dir(spark, "ingest_activity", base_dir))
    return remaining


# --- streaming ------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, job: str, base_dir: str) -> tuple[str, str]:
    run = job_dir(spark, job, base_dir)
    return f"{run}/out", f"{run}/checkpoints"


def _ingest_stream(spark: SparkSession, base_dir: str, out: str, checkpoints: str) -> DataFrame:
    return stream_ingest.stream_activity_ingest(spark, base_dir, "activity.parquet", out, f"{checkpoints}/ingest")


def stream_activity_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the activity feed as a stream into the clean table; return it read back."""
    out, checkpoints = _stream_dirs(spark, "stream_activity_ingest", base_dir)
    return _ingest_stream(spark, base_dir, out, checkpoints)


def stream_profile_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain current profiles from the change feed read as a stream."""
    out, checkpoints = _stream_dirs(spark, "stream_profile_changes", base_dir)
    return stream_profiles.stream_profile_changes(spark, base_dir, "profile_changes.parquet", out, checkpoints)


def stream_hourly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly event counts per kind kept current from the clean event stream."""
    out, checkpoints = _stream_dirs(spark, "stream_hourly_activity", base_dir)
    _ingest_stream(spark, base_dir, out, checkpoints)
    return stream_aggregates.stream_hourly_activity(spark, out, f"{out}/hourly", f"{checkpoints}/hourly")


def stream_user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user activity totals kept current from the clean event stream."""
    out, checkpoints = _stream_dirs(spark, "stream_user_activity_summary", base_dir)
    _ingest_stream(spark, base_dir, out, checkpoints)
    return stream_aggregates.stream_user_activity_summary(spark, out, f"{out}/summary", f"{checkpoints}/summary")


def stream_gap_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inactivity sessions kept current from the clean event stream."""
    out, checkpoints = _stream_dirs(spark, "stream_gap_sessions", base_dir)
    _ingest_stream(spark, base_dir, out, checkpoints)
    return stream_sessions.stream_gap_sessions(spark, out, f"{out}/sessions", f"{checkpoints}/sessions")


# --- approximate reports ---------------------------------------------------------------------

def approx_daily_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated daily distinct users, within two percent."""
    return approx.approx_daily_distinct_users(_clean_events(spark, base_dir, dedup=False))


def approx_session_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched median, 90th and 99th percentile of client-session duration per device."""
    return approx.approx_session_duration_quantiles(sessions.sessionize_by_id(_clean_events(
        spark, base_dir, "activity_id", "device", "kind", "session_id", "ts", "user_id")))


def approx_top_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page paths holding at least one percent of page views, found with heavy-hitter sketches."""
    return approx.approx_top_paths(_clean_events(spark, base_dir, "kind", "path", "ts"))


# --- learned scores ---------------------------------------------------------------------------

def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    """User features, computed once: every stage of a model reads them again."""
    work_dir(spark)
    return models.user_features(
        read_accounts(spark, base_dir), _clean_events(spark, base_dir, "amount", "kind", "session_id", "ts", "user_id", dedup=False),
        _normalized(spark, base_dir, "tags")).checkpoint()


def churn_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closing likelihood of every active account, learned from closed accounts."""
    return models.churn_propensity(_features(spark, base_dir))


def user_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behavioural segments of accounts by k-means."""
    return models.user_segments(_features(spark, base_dir))


def tag_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """New interest tags per user from implicit-feedback ALS."""
    return models.tag_recommendations(_normalized(spark, base_dir, "tags"))


def activity_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the day that departs most from the user's own activity history."""
    return models.activity_anomaly_scores(_clean_events(spark, base_dir, "ts", "user_id"))


def similar_users_by_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most similar other profiles by interest tags (Jaccard), per profile."""
    return similarity.similar_users_by_tags(_normalized(spark, base_dir, "tags"))


def change_source_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per change-feed source: accepted and rejected records, deletes and late arrivals."""
    return profile_reports.change_source_quality(read_profile_changes(spark, base_dir))


def profile_field_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and profile field, how often upserts change the normalized value."""
    return profile_reports.profile_field_churn(_accepted(spark, base_dir,
        "address", "birth_date", "change_id", "changed_at", "country", "display_name", "email", "op", "tags", "user_id"))


def section_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves between site sections on consecutive page views of client sessions."""
    return sessions.section_transitions(_clean_events(spark, base_dir,
                                                      "activity_id", "kind", "path", "session_id", "ts"))


def session_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 most common three-step section paths in client sessions."""
    return sessions.session_paths(_clean_events(spark, base_dir, "activity_id", "kind", "path", "session_id", "ts"))


def refund_abuse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose refunds exceed half of their purchases within 30 days."""
    return refunds.refund_abuse(_clean_events(spark, base_dir, "amount", "kind", "ts", "user_id"))


def monthly_user_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was known of every account at each month's end."""
    return snapshots.monthly_user_snapshots(
        read_accounts(spark, base_dir),
        _accepted(spark, base_dir, "change_id", "changed_at", "country", "op", "received_at", "user_id", dedup=False),
        _clean_events(spark, base_dir, "amount", "kind", "received_at", "ts", "user_id"))


def subject_access_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything held about each user, written to a table laid out by user; return it read back."""
    records = access.user_records(accounts=read_accounts(spark, base_dir), profile_changes=read_profile_changes(spark, base_dir),
                                  activity=read_activity(spark, base_dir))
    return access.write_access_export(records, job_dir(spark, "subject_access_export", base_dir))


def person_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile per person: all user ids of an identity cluster merged, with combined activity."""
    return persons.person_profiles(identity_clusters(spark, base_dir), _normalized(spark, base_dir), user_activity_summary(spark, base_dir))


def cluster_profile_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members of one identity cluster whose profiles disagree on country or birth date."""
    return persons.cluster_profile_conflicts(identity_clusters(spark, base_dir),
                                             _normalized(spark, base_dir, "country", "birth_date"))


def user_section_interests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's interest in site sections, recent views counting more."""
    return interests.user_section_interests(_clean_events(spark, base_dir, "kind", "path", "ts", "user_id"))


def simultaneous_device_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of a user's visits on two devices at the same time."""
    return devices.simultaneous_device_use(_clean_events(spark, base_dir, "device", "session_id", "ts", "user_id", dedup=False))


def near_duplicate_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of profiles with nearly equal names and places but no shared e-mail address."""
    return duplicates.near_duplicate_profiles(_normalized(spark, base_dir, "address", "display_name", "email"))


def frequent_section_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of site sections, of any length, that many sessions go through."""
    return sequences.frequent_section_sequences(_clean_events(spark, base_dir, "kind", "path", "session_id", "ts"))


def section_revenue_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase revenue credited to the site sections that buyers viewed in the week before."""
    return attribution.section_revenue_attribution(_clean_events(spark, base_dir, "amount", "kind", "path", "ts", "user_id"))


def account_takeover_suspects(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail changes soon followed by purchases on a device new to the user."""
    return takeovers.account_takeover_suspects(email_change_log(spark, base_dir),
                                               _clean_events(spark, base_dir, "amount", "device", "kind", "ts", "user_id"))


def demographics_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country, age and spending of the users in groups of at least ten."""
    return release.demographics_release(_normalized(spark, base_dir, "birth_date", "country"), user_activity_summary(spark, base_dir))


def profile_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the search index over names, cities and e-mail addresses; return it read back."""
    terms = search.profile_terms(_normalized(spark, base_dir, "address", "display_name", "email"))
    return search.write_search_index(terms, job_dir(spark, "profile_search_index", base_dir))
