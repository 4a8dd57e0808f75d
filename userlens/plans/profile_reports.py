"""Reports over current profiles and the accepted change stream.

Reports over normalized profiles reuse the standardization rules, so that
'DE ', 'de' and 'DE' count as one country and ' Ana@X.test' and
'ana@x.test' as one address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userlens.functions import normalize as N
from userlens.functions.time import seconds_between, utc_date
from userlens.operators.median import exact_median
from userlens.operators.ordered import ordered_within_key
from userlens.plans import sql
from userlens.plans.ingest import rejection_reason

COMPLETENESS_FIELDS = ["email", "display_name", "country", "birth_date", "tags", "address"]

# Rules checked on raw current profiles, in report order.
RULES = ["email_missing", "email_malformed", "email_not_canonical", "name_missing", "name_too_long",
         "country_invalid", "birth_date_implausible", "tags_repeated"]
MAX_NAME_LENGTH = 255

# Age bands at the end of the data period: (label, lowest age, highest age or None).
AGE_ON_DATE = "2025-07-01"
AGE_BANDS = [("<18", 0, 17), ("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44),
             ("45-54", 45, 54), ("55-64", 55, 64), ("65+", 65, None)]
UNKNOWN_BAND = "unknown"

LATE_AFTER_SECONDS = 3600
FREQUENT_CHANGES_PER_DAY = 20




def profile_completeness(normalized: DataFrame) -> DataFrame:
    """Share of normalized profiles filling each field; all six fields always listed."""
    address_filled = F.col("address").isNotNull() & (
        F.col("address.street").isNotNull() | F.col("address.city").isNotNull()
        | F.col("address.postcode").isNotNull())
    filled = {
        "email": F.col("email").isNotNull(),
        "display_name": F.col("display_name").isNotNull(),
        "country": F.col("country").isNotNull(),
        "birth_date": F.col("birth_date").isNotNull(),
        "tags": F.size("tags") > 0,
        "address": address_filled,
    }
    totals = normalized.agg(F.count(F.lit(1)).alias("n_profiles"),
                            *[F.count(F.when(cond, 1)).alias(f) for f, cond in filled.items()])
    stacked = totals.select("n_profiles", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("n_filled")) for f in COMPLETENESS_FIELDS])).alias("r"))
    return stacked.select(
        "r.field", "n_profiles", "r.n_filled",
        F.when(F.col("n_profiles") > 0, F.col("r.n_filled") / F.col("n_profiles")).otherwise(F.lit(0.0)).alias("share"))


def profile_rule_violations(current: DataFrame) -> DataFrame:
    """Profiles breaking each data-quality rule, with the smallest violating user_id."""
    email_missing = F.col("email").isNull() | (N.trimmed("email") == "")
    email_valid = N.email("email").isNotNull()
    name_missing = F.col("display_name").isNull() | (N.trimmed("display_name") == "")
    raw_tags = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    checks: dict[str, Column] = {
        "email_missing": email_missing,
        "email_malformed": ~email_missing & ~email_valid,
        "email_not_canonical": email_valid & (F.col("email") != N.token("email")),
        "name_missing": name_missing,
        "name_too_long": F.length(N.nfc_form("display_name")) > MAX_NAME_LENGTH,
        "country_invalid": F.col("country").isNotNull() & N.country("country").isNull(),
        "birth_date_implausible": F.col("birth_date").isNotNull() & N.birth_date("birth_date").isNull(),
        "tags_repeated": F.size(F.array_distinct(raw_tags)) < F.size(raw_tags),
    }
    totals = current.agg(*[
        F.struct(F.count(F.when(cond, 1)).alias("n"), F.min(F.when(cond, F.col("user_id"))).alias("u")).alias(rule)
        for rule, cond in checks.items()])
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"{rule}.n").alias("n_violations"),
                 F.col(f"{rule}.u").alias("example_user_id")) for rule in RULES])).alias("r"))
    return stacked.select("r.rule", "r.n_violations", "r.example_user_id")


def shared_emails(normalized: DataFrame) -> DataFrame:
    """Normalized addresses held by two or more profiles, with the holders sorted."""
    held = normalized.filter(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("n_users"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
    return held.filter(F.col("n_users") >= 2)


def tag_popularity(normalized: DataFrame) -> DataFrame:
    """Tags ranked by the profiles carrying them; the ranking runs over one row per tag."""
    total = normalized.agg(F.count(F.lit(1))).scalar()
    per_tag = (normalized.select(F.explode("tags").alias("tag"))
               .groupBy("tag").agg(F.count(F.lit(1)).alias("n_users")))
    order = Window.orderBy(F.col("n_users").desc(), F.col("tag").asc())
    return per_tag.select("tag", "n_users", (F.col("n_users") / total).alias("share"),
                          F.row_number().over(order).alias("rank"))


def age_in_years(birth: Column, on: str = AGE_ON_DATE) -> Column:
    """Whole years completed on 2025-07-01, the end of the data period."""
    ref = F.lit(on).cast("date")
    had_birthday = (F.month(ref) > F.month(birth)) | (
        (F.month(ref) == F.month(birth)) & (F.dayofmonth(ref) >= F.dayofmonth(birth)))
    return F.year(ref) - F.year(birth) - F.when(had_birthday, 0).otherwise(1)


def age_band(birth: Column) -> Column:
    age = age_in_years(birth)
    band = F.when(birth.isNull(), F.lit(UNKNOWN_BAND))
    for label, lo, hi in AGE_BANDS:
        band = band.when((age >= lo) if hi is None else age.between(lo, hi), F.lit(label))
    return band


def age_bands(normalized: DataFrame) -> DataFrame:
    """Profiles per age band on 2025-07-01, the end of the data period; all eight bands always listed."""
    labels = [b[0] for b in AGE_BANDS] + [UNKNOWN_BAND]
    counts = normalized.agg(F.count(F.lit(1)).alias("_total"), *[
        F.count(F.when(age_band(F.col("birth_date")) == label, 1)).alias(f"_b{i}")
        for i, label in enumerate(labels)])
    stacked = counts.select("_total", F.explode(F.array(*[
        F.struct(F.lit(label).alias("band"), F.col(f"_b{i}").alias("n_users")) for i, label in enumerate(labels)]))
        .alias("r"))
    return stacked.select("r.band", "r.n_users",
                          F.when(F.col("_total") > 0, F.col("r.n_users") / F.col("_total"))
                          .otherwise(F.lit(0.0)).alias("share"))


def profiles_by_country(normalized: DataFrame, accounts: DataFrame) -> DataFrame:
    active = accounts.filter(F.col("status") == "active").select("user_id", F.lit(True).alias("_active"))
    total = normalized.agg(F.count(F.lit(1))).scalar()
    per_country = (normalized.join(active, "user_id", "left")
                   .groupBy(F.coalesce("country", F.lit("unknown")).alias("country"))
                   .agg(F.count(F.lit(1)).alias("n_profiles"), F.count("_active").alias("n_active")))
    return per_country.withColumn("share", F.col("n_profiles") / total)


def email_change_log(accepted: DataFrame) -> DataFrame:
    """Changes of normalized e-mail between consecutive upserts of each user."""
    upserts = accepted.filter(F.col("op") == "upsert").withColumn("_email", N.email("email"))
    ordered = ordered_within_key(upserts, "user_id", ["changed_at", "change_id"], utc_date("changed_at"),
                                 previous={"old_email": "_email"})
    return (ordered.filter(~F.col("_email").eqNullSafe(F.col("old_email")))
            .select("user_id", "change_id", "changed_at", "old_email", F.col("_email").alias("new_email")))


def country_moves(accepted: DataFrame) -> DataFrame:
    """Moves between normalized countries across each user's upserts in event-time order."""
    located = (accepted.filter(F.col("op") == "upsert").withColumn("_country", N.country("country"))
               .filter(F.col("_country").isNotNull()))
    ordered = ordered_within_key(located, "user_id", ["changed_at", "change_id"], utc_date("changed_at"),
                                 previous={"from_country": "_country"})
    return (ordered.filter(F.col("from_country").isNotNull() & (F.col("from_country") != F.col("_country")))
            .select("user_id", "change_id", "changed_at", "from_country", F.col("_country").alias("to_country")))


def profile_changes_daily(accepted: DataFrame) -> DataFrame:
    late = seconds_between("received_at", "changed_at") > LATE_AFTER_SECONDS
    return (accepted.groupBy(utc_date("changed_at").alias("date"), "source")
            .agg(F.count(F.lit(1)).alias("n_changes"),
                 F.count(F.when(F.col("op") == "upsert", 1)).alias("n_upserts"),
                 F.count(F.when(F.col("op") == "delete", 1)).alias("n_deletes"),
                 F.countDistinct("user_id").alias("n_users"),
                 F.count(F.when(late, 1)).alias("n_late")))


def change_latency_report(accepted: DataFrame) -> DataFrame:
    """Per arrival day: changes, late ones, exact median and maximum delay."""
    delays = accepted.select(utc_date("received_at").alias("date"),
                             seconds_between("received_at", "changed_at").alias("delay"))
    stats = delays.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(F.col("delay") > LATE_AFTER_SECONDS, 1)).alias("n_late"),
        F.max("delay").alias("max_delay_s"))
    medians = exact_median(delays, ["date"], "delay", "median_delay_s")
    return stats.join(medians, "date").select("date", "n_changes", "n_late", "median_delay_s", "max_delay_s")


def frequent_profile_changers(accepted: DataFrame, threshold: int = FREQUENT_CHANGES_PER_DAY) -> DataFrame:
    per_day = accepted.groupBy("user_id", utc_date("changed_at").alias("date")).agg(
        F.count(F.lit(1)).alias("n_changes"), F.countDistinct("source").alias("n_sources"),
        F.min("changed_at").alias("first_at"), F.max("changed_at").alias("last_at"))
    return per_day.filter(F.col("n_changes") >= threshold)


def pseudonymize_profiles(normalized: DataFrame) -> DataFrame:
    """Analysis copy without direct personal data: hashed e-mail, birth year, country, tag count."""
    return normalized.select(
        "user_id", F.sha2(F.col("email"), 256).alias("email_hash"),
        F.year("birth_date").alias("birth_year"), "country",
        F.size("tags").cast("int").alias("n_tags"))


def change_source_quality(raw: DataFrame) -> DataFrame:
    """Per change-feed source: distinct records, accepted, rejected by reason, deletes and late arrivals.

    Monitors which upstream channel sends invalid or late records.  Every
    count is over distinct change ids, so redeliveries count once.
    """
    records = (raw.select("change_id", "source", "user_id", "op", "changed_at", "received_at")
               .distinct().withColumn("reason", rejection_reason()))
    accepted = F.col("reason").isNull()
    late = accepted & (seconds_between("received_at", "changed_at") > LATE_AFTER_SECONDS)
    out = records.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(accepted, 1)).alias("n_accepted"),
        F.count(F.when(F.col("reason") == "null_user_id", 1)).alias("n_null_user_id"),
        F.count(F.when(F.col("reason") == "null_changed_at", 1)).alias("n_null_changed_at"),
        F.count(F.when(F.col("reason") == "bad_op", 1)).alias("n_bad_op"),
        F.count(F.when(accepted & (N.token("op") == "delete"), 1)).alias("n_deletes"),
        F.count(F.when(late, 1)).alias("n_late"))
    return out.withColumn("reject_share", (F.col("n_records") - F.col("n_accepted")) / F.col("n_records"))


CHURN_FIELDS = ["email", "display_name", "country", "birth_date", "tags", "address"]


def profile_field_churn(accepted: DataFrame) -> DataFrame:
    """Per UTC month and profile field: how often an upsert changes the field's normalized value.

    Each upsert that follows an earlier upsert of the same user (event-time
    order, deletes skipped) is compared field by field with that previous
    upsert after normalization; unstable fields show a high change rate.
    ``accepted`` must hold one row per change_id.
    """
    upserts = accepted.filter(F.col("op") == "upsert").select(
        "user_id", "change_id", "changed_at",
        N.email("email").alias("email"), N.display_name("display_name").alias("display_name"),
        N.country("country").alias("country"), N.birth_date("birth_date").alias("birth_date"),
        N.tags("tags").alias("tags"), F.col("address"))
    ordered = ordered_within_key(upserts, "user_id", ["changed_at", "change_id"], utc_date("changed_at"),
                                 position="_pos", previous={f"_prev_{f}": f for f in CHURN_FIELDS})
    followers = ordered.filter(F.col("_pos") > 1)
    month = F.trunc(utc_date("changed_at"), "month")
    totals = followers.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_upserts"),
        *[F.count(F.when(~F.col(f).eqNullSafe(F.col(f"_prev_{f}")), 1)).alias(f) for f in CHURN_FIELDS])
    stacked = totals.select("month", "n_upserts", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("n_changed")) for f in CHURN_FIELDS])).alias("r"))
    return stacked.select("month", "r.field", "n_upserts", "r.n_changed",
                          (F.col("r.n_changed") / F.col("n_upserts")).alias("change_rate"))


PROFILE_COMPLETENESS_SQL = f"""WITH {sql.NORMALIZED_PROFILES},
t AS (SELECT count(*) AS n_profiles,
             count(email) AS email, count(display_name) AS display_name, count(country) AS country,
             count(birth_date) AS birth_date, count(*) FILTER (WHERE len(tags) > 0) AS tags,
             count(*) FILTER (WHERE address IS NOT NULL AND (address.street IS NOT NULL
               OR address.city IS NOT NULL OR address.postcode IS NOT NULL)) AS address FROM normalized),
u AS (UNPIVOT t ON email, display_name, country, birth_date, tags, address INTO NAME field VALUE n_filled)
SELECT field, n_profiles, n_filled, CASE WHEN n_profiles > 0 THEN n_filled / n_profiles ELSE 0.0 END AS share
FROM u"""

PROFILE_RULE_VIOLATIONS_SQL = f"""WITH {sql.CURRENT_PROFILES},
c AS (SELECT user_id,
        email IS NULL OR trim(email, {sql.TRIM_CHARS}) = '' AS email_missing,
        NOT (email IS NULL OR trim(email, {sql.TRIM_CHARS}) = '')
          AND NOT coalesce(regexp_full_match({sql.token('email')}, '[^@]+@[^@]+'), false) AS email_malformed,
        coalesce(regexp_full_match({sql.token('email')}, '[^@]+@[^@]+'), false)
          AND email <> {sql.token('email')} AS email_not_canonical,
        display_name IS NULL OR trim(display_name, {sql.TRIM_CHARS}) = '' AS name_missing,
        coalesce(length(nfc_normalize(display_name)) > 255, false) AS name_too_long,
        country IS NOT NULL AND ({sql.NORM_COUNTRY}) IS NULL AS country_invalid,
        birth_date IS NOT NULL AND ({sql.NORM_BIRTH_DATE}) IS NULL AS birth_date_implausible,
        len(list_distinct(coalesce(tags, []))) < len(coalesce(tags, [])) AS tags_repeated
      FROM current),
u AS (UNPIVOT c ON email_missing, email_malformed, email_not_canonical, name_missing, name_too_long,
      country_invalid, birth_date_implausible, tags_repeated INTO NAME rule VALUE hit)
SELECT rule, count(*) FILTER (WHERE hit) AS n_violations, min(user_id) FILTER (WHERE hit) AS example_user_id
FROM u GROUP BY rule"""

SHARED_EMAILS_SQL = f"""WITH {sql.NORMALIZED_PROFILES}
SELECT email, count(*) AS n_users, list_sort(list(user_id)) AS user_ids FROM normalized
WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2"""

TAG_POPULARITY_SQL = f"""WITH {sql.NORMALIZED_PROFILES},
t AS (SELECT unnest(tags) AS tag FROM normalized),
c AS (SELECT tag, count(*) AS n_users FROM t GROUP BY tag)
SELECT tag, n_users, n_users / (SELECT count(*) FROM normalized) AS share,
       CAST(row_number() OVER (ORDER BY n_users DESC, tag) AS INTEGER) AS rank FROM c"""

AGE_BANDS_SQL = f"""WITH {sql.NORMALIZED_PROFILES},
a AS (SELECT CASE WHEN birth_date IS NULL THEN NULL
                  ELSE date_part('year', DATE '2025-07-01') - date_part('year', birth_date)
                       - CASE WHEN strftime(birth_date, '%m-%d') <= '07-01' THEN 0 ELSE 1 END END AS age
      FROM normalized),
b AS (SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '<18' WHEN age <= 24 THEN '18-24'
                  WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54'
                  WHEN age <= 64 THEN '55-64' ELSE '65+' END AS band FROM a),
l AS (SELECT unnest(['<18', '18-24', '25-34', '35-44', '45-54', '55-64', '65+', 'unknown']) AS band)
SELECT l.band, count(b.band) AS n_users,
       CASE WHEN (SELECT count(*) FROM normalized) > 0
            THEN count(b.band) / (SELECT count(*) FROM normalized) ELSE 0.0 END AS share
FROM l LEFT JOIN b USING (band) GROUP BY l.band"""

PROFILES_BY_COUNTRY_SQL = f"""WITH {sql.NORMALIZED_PROFILES}
SELECT coalesce(n.country, 'unknown') AS country, count(*) AS n_profiles,
       count(*) FILTER (WHERE a.status = 'active') AS n_active,
       count(*) / (SELECT count(*) FROM normalized) AS share
FROM normalized n LEFT JOIN accounts a USING (user_id) GROUP BY 1"""

EMAIL_CHANGE_LOG_SQL = f"""WITH {sql.ACCEPTED_CHANGES},
u AS (SELECT user_id, change_id, changed_at, {sql.NORM_EMAIL} AS e FROM accepted WHERE op = 'upsert'),
l AS (SELECT *, lag(e) OVER (PARTITION BY user_id ORDER BY changed_at, change_id) AS old_email FROM u)
SELECT user_id, change_id, changed_at, old_email, e AS new_email FROM l WHERE e IS DISTINCT FROM old_email"""

COUNTRY_MOVES_SQL = f"""WITH {sql.ACCEPTED_CHANGES},
u AS (SELECT user_id, change_id, changed_at, {sql.NORM_COUNTRY} AS c FROM accepted WHERE op = 'upsert'),
k AS (SELECT *, lag(c) OVER (PARTITION BY user_id ORDER BY changed_at, change_id) AS from_country
      FROM u WHERE c IS NOT NULL)
SELECT user_id, change_id, changed_at, from_country, c AS to_country FROM k
WHERE from_country IS NOT NULL AND from_country <> c"""

PROFILE_CHANGES_DAILY_SQL = f"""WITH {sql.ACCEPTED_CHANGES}
SELECT {sql.utc_date('changed_at')} AS date, source, count(*) AS n_changes,
       count(*) FILTER (WHERE op = 'upsert') AS n_upserts, count(*) FILTER (WHERE op = 'delete') AS n_deletes,
       count(DISTINCT user_id) AS n_users,
       count(*) FILTER (WHERE {sql.seconds('received_at', 'changed_at')} > 3600) AS n_late
FROM accepted GROUP BY 1, 2"""

CHANGE_LATENCY_REPORT_SQL = f"""WITH {sql.ACCEPTED_CHANGES},
d AS (SELECT {sql.utc_date('received_at')} AS date, {sql.seconds('received_at', 'changed_at')} AS delay FROM accepted)
SELECT date, count(*) AS n_changes, count(*) FILTER (WHERE delay > 3600) AS n_late,
       median(delay) AS median_delay_s, max(delay) AS max_delay_s
FROM d GROUP BY date"""

FREQUENT_PROFILE_CHANGERS_SQL = f"""WITH {sql.ACCEPTED_CHANGES}
SELECT user_id, {sql.utc_date('changed_at')} AS date, count(*) AS n_changes, count(DISTINCT source) AS n_sources,
       min(changed_at) AS first_at, max(changed_at) AS last_at
FROM accepted GROUP BY 1, 2 HAVING count(*) >= 20"""

PSEUDONYMIZE_PROFILES_SQL = f"""WITH {sql.NORMALIZED_PROFILES}
SELECT user_id, sha256(email) AS email_hash, CAST(year(birth_date) AS INTEGER) AS birth_year, country,
       CAST(len(tags) AS INTEGER) AS n_tags
FROM normalized"""

CHANGE_SOURCE_QUALITY_SQL = f"""WITH r AS (SELECT DISTINCT change_id, source, user_id, op, changed_at, received_at
                                          FROM profile_changes),
c AS (SELECT *, CASE WHEN user_id IS NULL THEN 'null_user_id' WHEN changed_at IS NULL THEN 'null_changed_at'
                     WHEN {sql.token('op')} IS NULL OR {sql.token('op')} NOT IN ('upsert', 'delete') THEN 'bad_op'
                END AS reason FROM r)
SELECT source, count(*) AS n_records, count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
       count(*) FILTER (WHERE reason = 'null_user_id') AS n_null_user_id,
       count(*) FILTER (WHERE reason = 'null_changed_at') AS n_null_changed_at,
       count(*) FILTER (WHERE reason = 'bad_op') AS n_bad_op,
       count(*) FILTER (WHERE reason IS NULL AND {sql.token('op')} = 'delete') AS n_deletes,
       count(*) FILTER (WHERE reason IS NULL AND {sql.seconds('received_at', 'changed_at')} > 3600) AS n_late,
       (count(*) - count(*) FILTER (WHERE reason IS NULL)) / count(*) AS reject_share
FROM c GROUP BY source"""

PROFILE_FIELD_CHURN_SQL = f"""WITH {sql.ACCEPTED_CHANGES},
u AS (SELECT user_id, change_id, changed_at, {sql.NORM_EMAIL} AS email, {sql.NORM_NAME} AS display_name,
             {sql.NORM_COUNTRY} AS country, {sql.NORM_BIRTH_DATE} AS birth_date, {sql.NORM_TAGS} AS tags, address
      FROM accepted WHERE op = 'upsert'),
l AS (SELECT *, row_number() OVER w AS pos,
             lag(email) OVER w AS p_email, lag(display_name) OVER w AS p_name, lag(country) OVER w AS p_country,
             lag(birth_date) OVER w AS p_birth, lag(tags) OVER w AS p_tags, lag(address) OVER w AS p_address
      FROM u WINDOW w AS (PARTITION BY user_id ORDER BY changed_at, change_id)),
m AS (SELECT date_trunc('month', {sql.utc_date('changed_at')}) AS month, count(*) AS n_upserts,
             count(*) FILTER (WHERE email IS DISTINCT FROM p_email) AS email,
             count(*) FILTER (WHERE display_name IS DISTINCT FROM p_name) AS display_name,
             count(*) FILTER (WHERE country IS DISTINCT FROM p_country) AS country,
             count(*) FILTER (WHERE birth_date IS DISTINCT FROM p_birth) AS birth_date,
             count(*) FILTER (WHERE tags IS DISTINCT FROM p_tags) AS tags,
             count(*) FILTER (WHERE address IS DISTINCT FROM p_address) AS address
      FROM l WHERE pos > 1 GROUP BY 1),
s AS (UNPIVOT m ON email, display_name, country, birth_date, tags, address INTO NAME field VALUE n_changed)
SELECT CAST(month AS DATE) AS month, field, n_upserts, n_changed, n_changed / n_upserts AS change_rate FROM s"""
