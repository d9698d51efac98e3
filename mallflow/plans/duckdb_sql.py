"""The queries stated again in DuckDB SQL, over views named as the tables.

Each constant states in plain SQL what one query returns; the tests run it in
DuckDB over the same Parquet tables and compare it with the Spark result.
Fragments are composed at import time so every constant is one self-contained
statement.
"""

# --- fragments ---------------------------------------------------------------

# Integer text: optional white space, sign, ASCII digits.
_INT = r"""(CASE WHEN regexp_full_match({0}, '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(regexp_extract({0}, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END)"""
# Decimal text: optional sign, digits/fraction, exponent; white space around.
_DEC = r"""(CASE WHEN regexp_full_match({0}, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(regexp_extract({0}, '^\s*(\S+)\s*$', 1)) AS DOUBLE) END)"""
# Client time: ISO-8601 with 'T', 1-3 fraction digits, Z or +HH:MM.
_CLIENT_TS = r"""(CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,3}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
            THEN TRY_CAST({0} AS TIMESTAMPTZ) END)"""


def _int(e: str) -> str:
    return _INT.format(e)


def _dec(e: str) -> str:
    return _DEC.format(e)


def _client_ts(e: str) -> str:
    return _CLIENT_TS.format(e)


_PRODUCT = f"(CAST({_int('income')} AS HUGEINT) * CAST({_int('spendingScore')} AS HUGEINT))"
_MALE = "(gender IS NOT DISTINCT FROM 'Male')"
_CATEGORY = f"""(CASE
  WHEN {_PRODUCT} IS NULL THEN NULL
  WHEN {_PRODUCT} >= 5100 THEN CASE WHEN {_MALE} THEN 'Men''s Watches and Fashion Accessories' ELSE 'Women Handbags and Jewellery' END
  WHEN {_int('age')} IS NULL THEN NULL
  WHEN {_int('age')} < 30 THEN CASE WHEN {_MALE} THEN 'Men''s Sports and Active wear' ELSE 'Women''s Western wear' END
  ELSE CASE WHEN {_MALE} THEN 'Men''s Festive wear' ELSE 'Women''s Ethnic wear' END END)"""
_SPEND = f"TRY_CAST({_PRODUCT} // 100 AS BIGINT)"

# Parsed positions with envelope columns.
_POSITIONS = """positions AS (
  SELECT string_split(decode(value), ',')[1] AS customerId,
         string_split(decode(value), ',')[2] AS xCoordinate,
         string_split(decode(value), ',')[3] AS yCoordinate,
         decode(key) AS clientTimestamp,
         "timestamp" AS sent_ts, "partition" AS part, "offset" AS off
  FROM person_info)"""
_D2 = f"((100 - {_dec('xCoordinate')}) * (100 - {_dec('xCoordinate')}) + (100 - {_dec('yCoordinate')}) * (100 - {_dec('yCoordinate')}))"
_FENCE = f"""fence AS (SELECT *, sqrt({_D2}) AS distance FROM positions WHERE {_D2} < 10000)"""
_RECS = f"""recs AS (
  SELECT f.customerId, f.xCoordinate, f.yCoordinate, f.clientTimestamp,
         c.gender, c.age, c.income, c.spendingScore,
         {_CATEGORY} AS productCategory,
         f.sent_ts, f.part, f.off
  FROM fence f JOIN customer_info c ON f.customerId = c.customerId)"""

RECOMMENDATION_COLS = "customerId, xCoordinate, yCoordinate, clientTimestamp, gender, age, income, spendingScore, productCategory"

# --- queries -----------------------------------------------------------------

PARSE_POSITIONS_SQL = f"WITH {_POSITIONS} SELECT customerId, xCoordinate, yCoordinate, clientTimestamp FROM positions"

FILTER_GEOFENCE_SQL = f"WITH {_POSITIONS}, {_FENCE} SELECT customerId, xCoordinate, yCoordinate, clientTimestamp FROM fence"

JOIN_PROFILES_SQL = f"""WITH {_POSITIONS}, {_FENCE}
SELECT f.customerId, f.xCoordinate, f.yCoordinate, f.clientTimestamp, c.gender, c.age, c.income, c.spendingScore
FROM fence f JOIN customer_info c ON f.customerId = c.customerId"""

RECOMMENDATIONS_SQL = f"WITH {_POSITIONS}, {_FENCE}, {_RECS} SELECT {RECOMMENDATION_COLS} FROM recs"

ESTIMATE_SPEND_SQL = f"SELECT customerId, gender, age, income, spendingScore, {_SPEND} AS spend FROM customer_info"

CATEGORY_BY_PROFILE_SQL = f"""SELECT customerId, gender, age, income, spendingScore, {_SPEND} AS spend,
  {_CATEGORY} AS productCategory FROM customer_info"""

UNMATCHED_POSITIONS_SQL = f"""WITH {_POSITIONS}, {_FENCE}
SELECT customerId, xCoordinate, yCoordinate, clientTimestamp FROM fence f
WHERE NOT EXISTS (SELECT 1 FROM customer_info c WHERE c.customerId = f.customerId)"""

CATEGORY_COUNTS_SQL = f"""WITH {_POSITIONS}, {_FENCE}, {_RECS}
SELECT productCategory, count(*) AS recommendations, count(DISTINCT customerId) AS customers
FROM recs GROUP BY productCategory"""

HOURLY_CATEGORY_COUNTS_SQL = f"""WITH {_POSITIONS}, {_FENCE}, {_RECS}
SELECT date_trunc('hour', timezone('UTC', sent_ts)) AS hour, productCategory, count(*) AS recommendations
FROM recs GROUP BY ALL"""

DISTINCT_VISITORS_DAILY_SQL = f"""WITH {_POSITIONS}, {_FENCE}
SELECT CAST(timezone('UTC', sent_ts) AS DATE) AS day, count(DISTINCT customerId) AS visitors FROM fence GROUP BY ALL"""

DISTANCE_BAND_COUNTS_SQL = f"""WITH {_POSITIONS}, {_FENCE}
SELECT CAST(floor(distance / 10) * 10 AS INTEGER) AS band, count(*) AS events, count(DISTINCT customerId) AS persons
FROM fence GROUP BY ALL"""

VALIDATE_POSITION_MESSAGES_SQL = f"""WITH m AS (SELECT "partition" AS part, "offset" AS off, decode(key) AS k, decode(value) AS v FROM person_info)
SELECT part AS "partition", off AS "offset", CASE
  WHEN v IS NULL THEN 'null_value'
  WHEN len(string_split(v, ',')) < 3 THEN 'missing_field'
  WHEN {_dec("string_split(v, ',')[2]")} IS NULL OR {_dec("string_split(v, ',')[3]")} IS NULL THEN 'bad_coordinate'
  WHEN {_client_ts('k')} IS NULL THEN 'bad_timestamp'
  ELSE 'ok' END AS reason
FROM m"""

VALIDATE_PROFILES_SQL = f"""SELECT customerId, gender, age, income, spendingScore, CASE
  WHEN customerId IS NULL OR NOT regexp_full_match(customerId, '[0-9]+') THEN 'bad_id'
  WHEN {_int('income')} IS NULL THEN 'bad_income'
  WHEN {_int('spendingScore')} IS NULL THEN 'bad_score'
  WHEN {_int('age')} IS NULL THEN 'bad_age'
  WHEN gender IS NULL OR gender NOT IN ('Male', 'Female') THEN 'bad_gender'
  ELSE 'ok' END AS reason
FROM customer_info"""

LATEST_CHANGE_PER_CUSTOMER_SQL = """SELECT change_id, customerId, op, gender, age, income, spendingScore, changed_at
FROM (SELECT DISTINCT * FROM profile_changes)
QUALIFY row_number() OVER (PARTITION BY customerId ORDER BY changed_at DESC, change_id DESC) = 1"""

_UPSERT = """latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM profile_changes WHERE {cond})
  QUALIFY row_number() OVER (PARTITION BY customerId ORDER BY changed_at DESC, change_id DESC) = 1),
upserted AS (
  SELECT customerId, gender, age, income, spendingScore FROM customer_info c
  WHERE customerId IS NULL OR customerId NOT IN (SELECT customerId FROM latest)
  UNION ALL
  SELECT customerId, gender, age, income, spendingScore FROM latest WHERE op <> 'delete')"""

UPSERT_PROFILES_SQL = f"WITH {_UPSERT.format(cond='TRUE')} SELECT * FROM upserted"

_AS_OF = "changed_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'"
PROFILES_AS_OF_SQL = f"WITH {_UPSERT.format(cond=_AS_OF)} SELECT * FROM upserted"

DEDUPE_MESSAGES_SQL = """SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM person_info
QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") = 1"""

TRACKER_READING_DEDUPE_SQL = """SELECT min(reading_id) AS reading_id, person_id, x, y, observed_at
FROM tracker_readings GROUP BY person_id, x, y, observed_at"""

ENCODE_POSITIONS_SQL = """SELECT coalesce(strftime(timezone('UTC', observed_at), '%Y-%m-%dT%H:%M:%S.%g') || 'Z', '') AS key,
  coalesce(CAST(person_id AS VARCHAR), '') || ',' || coalesce(CAST(x AS VARCHAR), '') || ',' || coalesce(CAST(y AS VARCHAR), '') AS value
FROM tracker_readings"""

TOP_VISITORS_SQL = f"""WITH {_POSITIONS}, {_FENCE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, customerId) AS INTEGER) AS rank, customerId, count(*) AS events
FROM fence WHERE customerId IS NOT NULL GROUP BY customerId
QUALIFY rank <= 100"""

DUPLICATE_PROFILE_IDS_SQL = """SELECT customerId, count(*) AS profiles, sum(n) AS rows FROM (
  SELECT customerId, gender, age, income, spendingScore, count(*) AS n FROM customer_info GROUP BY ALL)
GROUP BY customerId HAVING count(*) >= 2"""

OFFSET_GAP_REPORT_SQL = """WITH o AS (SELECT DISTINCT "partition" AS p, "offset" AS off FROM person_info),
n AS (SELECT p, off, lead(off) OVER (PARTITION BY p ORDER BY off) AS nxt FROM o)
SELECT p AS "partition", off + 1 AS first_missing, nxt - 1 AS last_missing, nxt - off - 1 AS missing
FROM n WHERE nxt > off + 1"""

PARTITION_THROUGHPUT_MINUTELY_SQL = """SELECT "partition", date_trunc('minute', timezone('UTC', "timestamp")) AS minute,
  count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM person_info) GROUP BY ALL"""

_UTC = "timezone('UTC', {0})"
_HOUR = "date_trunc('hour', timezone('UTC', {0}))"
_DAY = "CAST(timezone('UTC', {0}) AS DATE)"
_AGE_BAND = f"""(CASE WHEN {_int('age')} IS NULL OR {_int('age')} < 18 THEN 'unknown'
  WHEN {_int('age')} < 30 THEN '18-29' WHEN {_int('age')} < 50 THEN '30-49' ELSE '50+' END)"""

FOOTFALL_HOURLY_SQL = f"""WITH {_POSITIONS}, {_FENCE}
SELECT {_HOUR.format('sent_ts')} AS hour, count(*) AS events, count(DISTINCT customerId) AS persons,
  count(DISTINCT CASE WHEN customerId IN (SELECT customerId FROM customer_info) THEN customerId END) AS customers
FROM fence GROUP BY ALL"""

HEATMAP_GRID_SQL = f"""WITH {_POSITIONS}, p AS (
  SELECT customerId, {_dec('xCoordinate')} AS x, {_dec('yCoordinate')} AS y FROM positions)
SELECT CAST(floor(x / 10) * 10 AS BIGINT) AS cell_x, CAST(floor(y / 10) * 10 AS BIGINT) AS cell_y,
  count(*) AS positions, count(DISTINCT customerId) AS persons
FROM p WHERE isfinite(x) AND isfinite(y) GROUP BY ALL"""

GEOFENCE_RADIUS_SWEEP_SQL = f"""WITH {_POSITIONS}, d AS (SELECT customerId, {_D2} AS d2 FROM positions WHERE {_D2} IS NOT NULL),
r AS (SELECT unnest([25, 50, 75, 100, 125]) AS radius)
SELECT CAST(radius AS INTEGER) AS radius, count(*) AS inside, count(DISTINCT customerId) AS persons
FROM d JOIN r ON d2 < radius * radius GROUP BY radius"""

PARSE_CLIENT_TIMESTAMPS_SQL = f"""SELECT "partition", "offset", {_client_ts('decode(key)')} AS client_ts, "timestamp" AS sent_ts FROM person_info"""

LATE_MESSAGE_REPORT_SQL = f"""WITH t AS (
  SELECT "timestamp" AS sent_ts, {_client_ts('decode(key)')} AS client_ts FROM person_info),
l AS (SELECT sent_ts, client_ts, (epoch_us(sent_ts) - epoch_us(client_ts)) / 1e6 AS lag FROM t)
SELECT {_HOUR.format('sent_ts')} AS hour, count(*) AS messages, count(*) FILTER (WHERE client_ts IS NULL) AS unreadable,
  count(*) FILTER (WHERE lag > 600) AS late, count(*) FILTER (WHERE lag < 0) AS ahead, CAST(trunc(max(lag)) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY ALL"""

FIRST_VISIT_PER_CUSTOMER_SQL = f"""WITH {_POSITIONS}, {_FENCE}
SELECT customerId, sent_ts AS first_sent, part AS first_partition, off AS first_offset FROM fence
WHERE customerId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerId ORDER BY sent_ts, part, off) = 1"""

FIRST_RECOMMENDATION_PER_DAY_SQL = f"""WITH {_POSITIONS}, {_FENCE}, {_RECS}
SELECT {_DAY.format('sent_ts')} AS day, {RECOMMENDATION_COLS} FROM recs
QUALIFY row_number() OVER (PARTITION BY customerId, {_DAY.format('sent_ts')}
  ORDER BY sent_ts, part, off, gender NULLS FIRST, age NULLS FIRST, income NULLS FIRST, spendingScore NULLS FIRST, productCategory NULLS FIRST) = 1"""

CUSTOMER_LAST_SEEN_SQL = f"""WITH {_POSITIONS}, {_FENCE}, {_RECS}
SELECT customerId, sent_ts, xCoordinate, yCoordinate, clientTimestamp, productCategory FROM recs
QUALIFY row_number() OVER (PARTITION BY customerId ORDER BY sent_ts DESC, part DESC, off DESC, productCategory ASC NULLS LAST) = 1"""

VISIT_FREQUENCY_SQL = f"""WITH {_POSITIONS}, {_FENCE}, {_RECS},
d AS (SELECT customerId, count(DISTINCT {_DAY.format('sent_ts')}) AS days FROM recs GROUP BY customerId)
SELECT days, count(*) AS customers FROM d GROUP BY days"""

SPEND_BAND_COUNTS_SQL = f"""WITH {_POSITIONS}, {_FENCE}, {_RECS}
SELECT ({_SPEND} // 10) * 10 AS band, count(*) AS rows, count(DISTINCT customerId) AS customers
FROM recs GROUP BY ALL"""

CATEGORY_MIX_BY_AGE_BAND_SQL = f"""WITH {_POSITIONS}, {_FENCE}, {_RECS},
c AS (SELECT {_AGE_BAND} AS age_band, productCategory, count(*) AS recommendations FROM recs GROUP BY ALL)
SELECT age_band, productCategory, recommendations, recommendations / sum(recommendations) OVER (PARTITION BY age_band) AS share FROM c"""

PROFILE_DEMOGRAPHICS_SQL = f"""SELECT CASE WHEN gender = 'Male' THEN 'Male' WHEN gender = 'Female' THEN 'Female' ELSE 'other' END AS gender_group,
  {_AGE_BAND} AS age_band, count(*) AS profiles, avg({_SPEND}) AS avg_spend
FROM customer_info GROUP BY ALL"""

TRACKER_COVERAGE_DAILY_SQL = f"""SELECT {_DAY.format('observed_at')} AS day, count(*) AS readings, count(DISTINCT person_id) AS persons,
  count(*) FILTER (WHERE person_id IS NULL OR x IS NULL OR y IS NULL) AS incomplete,
  count(*) FILTER (WHERE x NOT BETWEEN 0 AND 199 OR y NOT BETWEEN 0 AND 199) AS outside_grid
FROM (SELECT DISTINCT ON (reading_id) * FROM tracker_readings) GROUP BY ALL"""

_ENCODED = """encoded AS (SELECT coalesce(strftime(timezone('UTC', observed_at), '%Y-%m-%dT%H:%M:%S.%g') || 'Z', '') AS key,
  coalesce(CAST(person_id AS VARCHAR), '') || ',' || coalesce(CAST(x AS VARCHAR), '') || ',' || coalesce(CAST(y AS VARCHAR), '') AS value
FROM tracker_readings)"""

READINGS_VS_MESSAGES_RECONCILE_SQL = f"""WITH {_ENCODED},
a AS (SELECT key, value, count(*) AS n FROM encoded GROUP BY ALL),
b AS (SELECT decode(key) AS key, decode(value) AS value, count(*) AS n FROM person_info GROUP BY ALL)
SELECT coalesce(a.key, b.key) AS key, coalesce(a.value, b.value) AS value, coalesce(a.n, 0) AS in_readings, coalesce(b.n, 0) AS in_topic
FROM a FULL OUTER JOIN b ON a.key IS NOT DISTINCT FROM b.key AND a.value IS NOT DISTINCT FROM b.value
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)"""

CLEAN_RECOMMENDATIONS_SQL = f"""WITH m AS (SELECT DISTINCT ON (key, value) * FROM person_info),
positions AS (
  SELECT string_split(decode(value), ',')[1] AS customerId, string_split(decode(value), ',')[2] AS xCoordinate,
         string_split(decode(value), ',')[3] AS yCoordinate, decode(key) AS clientTimestamp FROM m),
{_FENCE},
c AS (SELECT DISTINCT * FROM customer_info),
recs AS (SELECT f.customerId, f.xCoordinate, f.yCoordinate, f.clientTimestamp, gender, age, income, spendingScore,
  {_CATEGORY} AS productCategory FROM fence f JOIN c ON f.customerId = c.customerId)
SELECT {RECOMMENDATION_COLS} FROM recs WHERE productCategory IS NOT NULL"""

QUARANTINE_BAD_MESSAGES_SQL = f"""WITH v AS (
  SELECT "partition", "offset", decode(key) AS key, decode(value) AS value, CASE
  WHEN value IS NULL THEN 'null_value'
  WHEN len(string_split(decode(value), ',')) < 3 THEN 'missing_field'
  WHEN {_dec("string_split(decode(value), ',')[2]")} IS NULL OR {_dec("string_split(decode(value), ',')[3]")} IS NULL THEN 'bad_coordinate'
  WHEN {_client_ts('decode(key)')} IS NULL THEN 'bad_timestamp'
  ELSE 'ok' END AS reason FROM person_info)
SELECT * FROM v WHERE reason <> 'ok'"""

QUARANTINE_BAD_PROFILES_SQL = f"""SELECT DISTINCT customerId, gender, age, income, spendingScore FROM ({VALIDATE_PROFILES_SQL}) WHERE reason = 'ok'"""

VISIT_SESSIONS_SQL = f"""WITH m AS (SELECT DISTINCT ON (key, value) key, value FROM person_info),
positions AS (
  SELECT string_split(decode(value), ',')[1] AS customerId, string_split(decode(value), ',')[2] AS xCoordinate,
         string_split(decode(value), ',')[3] AS yCoordinate, decode(key) AS clientTimestamp FROM m),
{_FENCE},
e AS (SELECT customerId, {_client_ts('clientTimestamp')} AS ts FROM fence),
g AS (SELECT customerId, ts, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
      FROM e WHERE ts IS NOT NULL AND customerId IS NOT NULL WINDOW w AS (PARTITION BY customerId ORDER BY ts)),
n AS (SELECT customerId, ts, sum(s) OVER (PARTITION BY customerId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT customerId, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events FROM n GROUP BY customerId, visit"""

DWELL_TIME_DAILY_SQL = f"""WITH v AS ({VISIT_SESSIONS_SQL})
SELECT customerId, {_DAY.format('visit_start')} AS day, count(*) AS visits,
  sum((epoch_us(visit_end) - epoch_us(visit_start)) / 1e6) AS dwell_seconds FROM v GROUP BY ALL"""

BACKFILL_RECOMMENDATIONS_RANGE_SQL = f"""WITH {_POSITIONS}, {_FENCE}, {_RECS}
SELECT {RECOMMENDATION_COLS} FROM recs
WHERE sent_ts >= TIMESTAMPTZ '2026-03-09 00:00:00+00' AND sent_ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'"""

LATEST_POSITION_SQL = f"""WITH {_POSITIONS}, {_FENCE}
SELECT customerId, sent_ts, xCoordinate, yCoordinate, clientTimestamp FROM fence WHERE customerId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerId ORDER BY sent_ts DESC, part DESC, off DESC) = 1"""

CATEGORY_TOTALS_SQL = f"""WITH {_POSITIONS}, {_FENCE}, {_RECS}
SELECT productCategory, count(*) AS recommendations FROM recs GROUP BY productCategory"""

MESSAGE_LOG_SQL = """SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM person_info"""

ENVELOPE_TEXT_SQL = """SELECT decode(key) AS key, decode(value) AS value FROM person_info"""

RECOMMENDATION_FUNNEL_DAILY_SQL = f"""WITH {_POSITIONS},
per_id AS (SELECT customerId, count(*) AS n, count(*) FILTER (WHERE {_CATEGORY} IS NULL) AS nulls
           FROM customer_info WHERE customerId IS NOT NULL GROUP BY customerId),
p AS (SELECT p.customerId, {_DAY.format('sent_ts')} AS day,
        {_dec('xCoordinate')} IS NOT NULL AND {_dec('yCoordinate')} IS NOT NULL AS readable,
        coalesce({_D2} < 10000, false) AS in_fence, per_id.n, per_id.nulls
      FROM positions p LEFT JOIN per_id ON p.customerId = per_id.customerId)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE readable) AS readable, count(*) FILTER (WHERE in_fence) AS in_fence,
  count(*) FILTER (WHERE in_fence AND n IS NOT NULL) AS matched,
  CAST(coalesce(sum(n) FILTER (WHERE in_fence), 0) AS BIGINT) AS recommendations,
  CAST(coalesce(sum(nulls) FILTER (WHERE in_fence), 0) AS BIGINT) AS null_category
FROM p GROUP BY day"""

DECODED_MESSAGES_SQL = f"WITH {_POSITIONS}, {_FENCE}, {_RECS} SELECT customerId AS key, {RECOMMENDATION_COLS} FROM recs"

CHANGE_AUDIT_SQL = """WITH c AS (SELECT DISTINCT ON (change_id) * FROM profile_changes)
SELECT change_id, customerId, op, changed_at,
  coalesce(max(changed_at) OVER (PARTITION BY customerId ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > changed_at, false) AS late
FROM c"""

PROFILE_HISTORY_VERSIONS_SQL = """WITH c AS (SELECT DISTINCT ON (change_id) * FROM profile_changes),
o AS (SELECT *, lead(changed_at) OVER (PARTITION BY customerId ORDER BY changed_at, change_id) AS valid_to FROM c),
f AS (SELECT customerId, min(changed_at) AS first_change FROM c GROUP BY customerId)
SELECT p.customerId, p.gender, p.age, p.income, p.spendingScore, CAST(NULL AS TIMESTAMPTZ) AS valid_from, f.first_change AS valid_to
FROM customer_info p LEFT JOIN f ON p.customerId = f.customerId
UNION ALL
SELECT customerId, gender, age, income, spendingScore, changed_at AS valid_from, valid_to FROM o WHERE op <> 'delete'"""

_CATEGORY_SETS = """(SELECT customerId,
    list_concat(coalesce(list_sort(list_distinct(list(cat) FILTER (WHERE cat IS NOT NULL))), []::VARCHAR[]),
                CASE WHEN bool_or(cat IS NULL) THEN [NULL]::VARCHAR[] ELSE []::VARCHAR[] END) AS cats
  FROM {0} GROUP BY customerId)"""

CATEGORY_CHANGES_AFTER_UPDATES_SQL = f"""WITH {_UPSERT.format(cond='TRUE')},
b0 AS (SELECT customerId, {_CATEGORY} AS cat FROM customer_info),
a0 AS (SELECT customerId, {_CATEGORY} AS cat FROM upserted),
b AS {_CATEGORY_SETS.format('b0')},
a AS {_CATEGORY_SETS.format('a0')}
SELECT coalesce(b.customerId, a.customerId) AS customerId,
  coalesce(b.cats, []::VARCHAR[]) AS "before", coalesce(a.cats, []::VARCHAR[]) AS "after"
FROM b FULL OUTER JOIN a ON b.customerId IS NOT DISTINCT FROM a.customerId
WHERE coalesce(b.cats, []::VARCHAR[]) IS DISTINCT FROM coalesce(a.cats, []::VARCHAR[])"""

BATCH_REFRESH_RECOMMENDATIONS_SQL = f"""WITH {_POSITIONS}, {_FENCE},
v AS ({PROFILE_HISTORY_VERSIONS_SQL}),
m AS (SELECT *, timezone('UTC', date_trunc('day', timezone('UTC', sent_ts))) AS midnight FROM fence)
SELECT m.customerId, m.xCoordinate, m.yCoordinate, m.clientTimestamp, gender, age, income, spendingScore, {_CATEGORY} AS productCategory
FROM m JOIN v ON m.customerId = v.customerId
  AND (v.valid_from IS NULL OR v.valid_from < m.midnight) AND (v.valid_to IS NULL OR v.valid_to >= m.midnight)"""

PEAK_OCCUPANCY_DAILY_SQL = f"""WITH v AS ({VISIT_SESSIONS_SQL}),
s AS (SELECT epoch_us(visit_start) AS a, epoch_us(visit_end) AS b FROM v),
d AS (SELECT unnest(range(a // 86400000000, b // 86400000000 + 1)) AS day, a, b FROM s),
p AS (SELECT day, greatest(a, day * 86400000000) AS a, least(b, (day + 1) * 86400000000 - 1) AS b FROM d),
n AS (SELECT day, t, (SELECT count(*) FROM p WHERE p.day = i.day AND p.a <= i.t AND p.b >= i.t) AS present
      FROM (SELECT DISTINCT day, a AS t FROM p) i)
SELECT DATE '1970-01-01' + day::INT AS day, present AS peak, make_timestamptz(min(t)) AS peak_at
FROM n WHERE present = (SELECT max(present) FROM n m WHERE m.day = n.day) GROUP BY day, present"""

VISITOR_RETENTION_WEEKLY_SQL = f"""WITH {_POSITIONS}, {_FENCE},
w AS (SELECT DISTINCT customerId, date_trunc('week', timezone('UTC', sent_ts))::DATE AS week FROM fence WHERE customerId IS NOT NULL),
c AS (SELECT customerId, week, min(week) OVER (PARTITION BY customerId) AS cohort FROM w)
SELECT cohort AS cohort_week, ((week - cohort) // 7)::INT AS weeks_later, count(*) AS visitors,
  count(*) / (SELECT count(DISTINCT customerId) FROM c d WHERE d.cohort = c.cohort) AS share
FROM c GROUP BY cohort, week"""

RECOMMENDATION_CORRECTIONS_SQL = f"""WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM person_info),
positions AS (SELECT topic, "partition", "offset", "timestamp" AS sent_ts, string_split(decode(value), ',')[1] AS customerId,
  string_split(decode(value), ',')[2] AS xCoordinate, string_split(decode(value), ',')[3] AS yCoordinate FROM m),
{_FENCE},
c AS (SELECT DISTINCT ON (change_id) change_id, customerId, op, changed_at, {_CATEGORY} AS cat FROM profile_changes),
q AS (SELECT customerId, {_CATEGORY} AS cat FROM customer_info),
base AS (SELECT customerId, list_concat(list_sort(list_distinct(list(cat))), CASE WHEN bool_or(cat IS NULL) THEN [NULL] ELSE [] END) AS cats
         FROM q GROUP BY customerId),
i AS (SELECT *, 'correct' AS which, sent_ts AS at FROM fence
      UNION ALL SELECT *, 'published', timezone('UTC', date_trunc('day', timezone('UTC', sent_ts))) FROM fence),
l AS (SELECT i.*, c.op, c.cat, c.change_id FROM i LEFT JOIN c ON c.customerId = i.customerId AND c.changed_at < i.at
      QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset", which ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1),
r AS (SELECT l.*, CASE WHEN change_id IS NULL THEN coalesce(base.cats, []) WHEN op = 'delete' THEN [] ELSE [cat] END AS cats
      FROM l LEFT JOIN base ON base.customerId = l.customerId)
SELECT a.topic, a."partition", a."offset", a.sent_ts, a.customerId, a.cats AS published, b.cats AS correct
FROM r a JOIN r b ON a.topic = b.topic AND a."partition" = b."partition" AND a."offset" = b."offset"
WHERE a.which = 'published' AND b.which = 'correct' AND a.cats IS DISTINCT FROM b.cats"""

ERASE_DELETED_CUSTOMERS_SQL = f"""WITH last AS ({LATEST_CHANGE_PER_CUSTOMER_SQL})
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM person_info
WHERE coalesce(string_split(decode(value), ',')[1] NOT IN (SELECT customerId FROM last WHERE op = 'delete'), TRUE)"""

COMPANION_GROUPS_SQL = f"""WITH RECURSIVE m AS (SELECT DISTINCT key, value FROM person_info),
positions AS (SELECT string_split(decode(value), ',')[1] AS customerId, string_split(decode(value), ',')[2] AS xCoordinate,
  string_split(decode(value), ',')[3] AS yCoordinate, decode(key) AS clientTimestamp FROM m),
{_FENCE},
s AS (SELECT DISTINCT customerId AS id, date_trunc('minute', {_client_ts('clientTimestamp')}) AS minute, {_dec('xCoordinate')} AS x, {_dec('yCoordinate')} AS y
      FROM fence WHERE customerId IS NOT NULL AND {_client_ts('clientTimestamp')} IS NOT NULL),
links AS (SELECT a.id AS a, b.id AS b FROM s a JOIN s b USING (minute, x, y) WHERE a.id <> b.id GROUP BY ALL HAVING count(DISTINCT minute) >= 3),
reach AS (SELECT a, a AS b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
groups AS (SELECT a AS customerId, min(b) AS group_id FROM reach GROUP BY a)
SELECT customerId, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""

ENTRY_RECOMMENDATIONS_SQL = f"""WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM person_info),
positions AS (SELECT topic, "partition" AS part, "offset" AS off, "timestamp" AS sent_ts, string_split(decode(value), ',')[1] AS customerId,
  string_split(decode(value), ',')[2] AS xCoordinate, string_split(decode(value), ',')[3] AS yCoordinate, decode(key) AS clientTimestamp FROM m),
p AS (SELECT *, {_D2} < 10000 AS inside FROM positions WHERE customerId IS NOT NULL AND {_D2} IS NOT NULL),
fence AS (SELECT * FROM p QUALIFY inside AND NOT coalesce(lag(inside) OVER (PARTITION BY customerId ORDER BY sent_ts, topic, part, off), FALSE)),
{_RECS} SELECT {RECOMMENDATION_COLS} FROM recs"""
