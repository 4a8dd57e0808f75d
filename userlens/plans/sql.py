"""Shared building blocks of the expected-result SQL (DuckDB dialect)."""

# White space stripped by trimming: space, tab, newline, carriage return, form feed, vertical tab.
TRIM_CHARS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def token(col: str) -> str:
    return f"lower(trim({col}, {TRIM_CHARS}))"


def utc_date(col: str) -> str:
    return f"CAST(({col} AT TIME ZONE 'UTC') AS DATE)"


def seconds(later: str, earlier: str) -> str:
    return f"(epoch_us({later}) - epoch_us({earlier})) / 1000000.0"


def money_sum(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(18, 2))) AS DOUBLE)"


CLEAN_ACTIVITY = f"""clean AS (
  SELECT DISTINCT activity_id, user_id, session_id, {token('kind')} AS kind, ts, received_at,
         device, path, amount
  FROM activity WHERE ts IS NOT NULL)"""

ACCEPTED_CHANGES = f"""accepted AS (
  SELECT DISTINCT change_id, user_id, {token('op')} AS op, changed_at, received_at, source,
         email, display_name, country, birth_date, tags, address
  FROM profile_changes
  WHERE user_id IS NOT NULL AND changed_at IS NOT NULL AND {token('op')} IN ('upsert', 'delete'))"""

LATEST_CHANGE = """latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM accepted) WHERE rn = 1)"""

CURRENT_PROFILES = f"""{ACCEPTED_CHANGES},
{LATEST_CHANGE},
current AS (
  SELECT user_id, email, display_name, country, birth_date, tags, address,
         changed_at AS updated_at, change_id
  FROM latest WHERE op = 'upsert')"""

NORM_EMAIL = f"CASE WHEN regexp_full_match({token('email')}, '[^@]+@[^@]+') THEN {token('email')} END"
NORM_COUNTRY = (f"CASE WHEN regexp_full_match(upper(trim(country, {TRIM_CHARS})), '[A-Z]{{2}}') "
                f"AND upper(trim(country, {TRIM_CHARS})) <> 'ZZ' THEN upper(trim(country, {TRIM_CHARS})) END")
NORM_BIRTH_DATE = ("CASE WHEN birth_date > DATE '1900-01-01' AND birth_date < DATE '2025-07-01' "
                   "THEN birth_date END")
NORM_TAGS = (f"list_sort(list_distinct(list_filter(list_transform(coalesce(tags, []), "
             f"lambda t: {token('t')}), lambda t: t <> '')))")
NORM_NAME = (f"CASE WHEN trim(nfc_normalize(display_name), {TRIM_CHARS}) <> '' "
             f"THEN trim(nfc_normalize(display_name), {TRIM_CHARS}) END")

NORMALIZED_PROFILES = f"""{CURRENT_PROFILES},
normalized AS (
  SELECT user_id, {NORM_EMAIL} AS email, {NORM_NAME} AS display_name, {NORM_COUNTRY} AS country,
         {NORM_BIRTH_DATE} AS birth_date, {NORM_TAGS} AS tags, address, updated_at
  FROM current)"""
