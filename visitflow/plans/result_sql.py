"""Plain SQL statements of what the session and flow jobs return, for cross-checking.

Each statement runs on DuckDB over the input tables registered as views under
their table names (`user_visit_action`, `user_info`, `task_info`). They restate
the jobs' rules in a second engine with the same default parameters as the job
functions of `visitflow.plans.jobs`, so a test can compare the two row for row.
"""

from __future__ import annotations

# Validation and typing of the raw log, as a chain of common table expressions
# ending in `classified` (raw rows plus reason) and `actions` (typed valid rows).
VALID_ACTIONS_CTE = r"""
WITH trimmed AS (
  SELECT *,
    regexp_replace(regexp_replace(order_category_ids, '^,', ''), ',$', '') AS _oc,
    regexp_replace(regexp_replace(order_product_ids, '^,', ''), ',$', '') AS _op,
    regexp_replace(regexp_replace(pay_category_ids, '^,', ''), ',$', '') AS _pc,
    regexp_replace(regexp_replace(pay_product_ids, '^,', ''), ',$', '') AS _pp
  FROM user_visit_action
),
classified AS (
  SELECT *,
    CASE
      WHEN session_id IS NULL OR session_id = '' THEN 'no_session'
      WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date'
      WHEN action_time IS NULL
           OR NOT regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
           OR try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
      WHEN NOT (
           (_oc IS NULL OR _oc = '' OR list_bool_and(list_transform(string_split(_oc, ','),
                lambda i: regexp_full_match(i, '[0-9]+') AND try_cast(i AS BIGINT) IS NOT NULL)))
       AND (_op IS NULL OR _op = '' OR list_bool_and(list_transform(string_split(_op, ','),
                lambda i: regexp_full_match(i, '[0-9]+') AND try_cast(i AS BIGINT) IS NOT NULL)))
       AND (_pc IS NULL OR _pc = '' OR list_bool_and(list_transform(string_split(_pc, ','),
                lambda i: regexp_full_match(i, '[0-9]+') AND try_cast(i AS BIGINT) IS NOT NULL)))
       AND (_pp IS NULL OR _pp = '' OR list_bool_and(list_transform(string_split(_pp, ','),
                lambda i: regexp_full_match(i, '[0-9]+') AND try_cast(i AS BIGINT) IS NOT NULL)))
      ) THEN 'bad_list'
    END AS reason
  FROM trimmed
),
actions AS (
  SELECT
    CAST(date AS DATE) AS date,
    user_id,
    session_id,
    page_id,
    try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time,
    nullif(search_keyword, '') AS search_keyword,
    click_category_id,
    click_product_id,
    CASE WHEN _oc <> '' THEN list_transform(string_split(_oc, ','), lambda i: CAST(i AS BIGINT)) END AS order_category_ids,
    CASE WHEN _op <> '' THEN list_transform(string_split(_op, ','), lambda i: CAST(i AS BIGINT)) END AS order_product_ids,
    CASE WHEN _pc <> '' THEN list_transform(string_split(_pc, ','), lambda i: CAST(i AS BIGINT)) END AS pay_category_ids,
    CASE WHEN _pp <> '' THEN list_transform(string_split(_pp, ','), lambda i: CAST(i AS BIGINT)) END AS pay_product_ids
  FROM classified
  WHERE reason IS NULL
)
"""

ACTION_SELECT = """date, user_id, session_id, page_id, action_time, search_keyword, click_category_id,
  click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids"""

# Session summaries over every valid action, then the user join.
SESSIONS_CTE = (
    VALID_ACTIONS_CTE
    + r""",
sessions AS (
  SELECT
    session_id,
    min(user_id) AS user_id,
    coalesce(list_sort(list(DISTINCT search_keyword) FILTER (WHERE search_keyword IS NOT NULL)), []::VARCHAR[])
      AS search_keywords,
    coalesce(list_sort(list(DISTINCT click_category_id) FILTER (WHERE click_category_id IS NOT NULL)), []::BIGINT[])
      AS click_category_ids,
    min(action_time) AS start_time,
    max(action_time) AS end_time,
    CAST(date_diff('second', min(action_time), max(action_time)) AS BIGINT) AS visit_length,
    CAST(count(*) AS BIGINT) AS step_length
  FROM actions
  GROUP BY session_id
),
sessions_users AS (
  SELECT s.*, u.age, u.occupation, u.city, u.gender
  FROM sessions s JOIN user_info u ON s.user_id = u.user_id
)
"""
)

SESSION_SELECT = """session_id, user_id, search_keywords, click_category_ids, start_time, end_time,
  visit_length, step_length"""
COHORT_SELECT = SESSION_SELECT + ", age, occupation, city, gender"

# The default cohort: every session of a known user.
COHORT_CTE = (
    SESSIONS_CTE
    + r""",
cohort AS (SELECT * FROM sessions_users),
details AS (
  SELECT a.* FROM actions a WHERE a.session_id IN (SELECT session_id FROM cohort)
),
mentions AS (
  SELECT session_id, date, click_category_id AS category_id, 'click' AS kind FROM details
  WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT session_id, date, unnest(order_category_ids) AS category_id, 'order' AS kind FROM details
  UNION ALL
  SELECT session_id, date, unnest(pay_category_ids) AS category_id, 'pay' AS kind FROM details
),
scorecard AS (
  SELECT category_id,
    CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
    CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
    CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS payment_count
  FROM mentions WHERE category_id IS NOT NULL GROUP BY category_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, payment_count DESC,
    category_id ASC) AS INTEGER) AS rank
  FROM scorecard
),
top_cats AS (SELECT * FROM ranked WHERE rank <= 10),
session_clicks AS (
  SELECT session_id, click_category_id AS category_id, CAST(count(*) AS BIGINT) AS click_count
  FROM details WHERE click_category_id IS NOT NULL GROUP BY 1, 2
),
top_clicks AS (
  SELECT * FROM session_clicks WHERE category_id IN (SELECT category_id FROM top_cats)
),
winners AS (
  SELECT category_id, session_id, click_count FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id ASC) AS rn
    FROM top_clicks) WHERE rn <= 10
),
strata AS (
  SELECT session_id, CAST(start_time AS DATE) AS start_date, CAST(hour(start_time) AS INTEGER) AS start_hour
  FROM cohort
),
hourly AS (
  SELECT start_date, start_hour, CAST(count(*) AS BIGINT) AS session_count FROM strata GROUP BY 1, 2
),
quotas AS (
  SELECT start_date, start_hour, session_count, day_count,
    CAST(least(session_count, (session_count * (100 // days)) // day_count) AS BIGINT) AS quota
  FROM (
    SELECT *, CAST(sum(session_count) OVER (PARTITION BY start_date) AS BIGINT) AS day_count,
      CAST((SELECT count(DISTINCT start_date) FROM hourly) AS BIGINT) AS days
    FROM hourly)
),
sample AS (
  SELECT c.* FROM cohort c WHERE c.session_id IN (
    SELECT session_id FROM (
      SELECT s.session_id, q.quota,
        row_number() OVER (PARTITION BY s.start_date, s.start_hour
                           ORDER BY md5('42:' || s.session_id), s.session_id) AS rn
      FROM strata s JOIN quotas q USING (start_date, start_hour)) WHERE rn <= quota)
)
"""
)

NORMALIZE_ACTIONS_SQL = VALID_ACTIONS_CTE + f"SELECT {ACTION_SELECT} FROM actions"

ACTION_REJECTS_SQL = (
    VALID_ACTIONS_CTE
    + """SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id,
  click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, reason
FROM classified WHERE reason IS NOT NULL"""
)

ACTIONS_BY_DATE_SQL = NORMALIZE_ACTIONS_SQL

USER_PROFILES_SQL = "SELECT user_id, username, name, age, occupation, city, gender FROM user_info"

TASK_LOOKUP_SQL = """SELECT * FROM task_info
WHERE task_id = (SELECT min(task_id) FROM task_info WHERE task_status = 'created')"""

SESSION_SUMMARY_SQL = SESSIONS_CTE + f"SELECT {SESSION_SELECT} FROM sessions"
SESSIONS_WITH_USERS_SQL = SESSIONS_CTE + f"SELECT {COHORT_SELECT} FROM sessions_users"
FILTER_AGE_SQL = SESSIONS_CTE + f"SELECT {COHORT_SELECT} FROM sessions_users WHERE age BETWEEN 18 AND 40"
FILTER_OCCUPATION_SQL = (
    SESSIONS_CTE + f"SELECT {COHORT_SELECT} FROM sessions_users WHERE occupation IN ('engineer', 'teacher')"
)
FILTER_CITY_SQL = SESSIONS_CTE + f"SELECT {COHORT_SELECT} FROM sessions_users WHERE city IN ('Mormoor', 'Valmora')"
FILTER_GENDER_SQL = SESSIONS_CTE + f"SELECT {COHORT_SELECT} FROM sessions_users WHERE gender = 'female'"
FILTER_KEYWORDS_SQL = (
    SESSIONS_CTE
    + f"""SELECT {COHORT_SELECT} FROM sessions_users
WHERE list_has_any(search_keywords, ['linen hose', 'tundra headphones'])"""
)
FILTER_CATEGORIES_SQL = (
    SESSIONS_CTE + f"SELECT {COHORT_SELECT} FROM sessions_users WHERE list_has_any(click_category_ids, [1, 2]::BIGINT[])"
)
SESSION_COHORT_SQL = COHORT_CTE + f"SELECT {COHORT_SELECT} FROM cohort"
COHORT_ACTIONS_SQL = COHORT_CTE + f"SELECT {ACTION_SELECT} FROM details"

_VISIT_CASE = """CASE WHEN visit_length BETWEEN 1 AND 3 THEN '1s_3s' WHEN visit_length BETWEEN 4 AND 6 THEN '4s_6s'
  WHEN visit_length BETWEEN 7 AND 9 THEN '7s_9s' WHEN visit_length BETWEEN 10 AND 30 THEN '10s_30s'
  WHEN visit_length BETWEEN 31 AND 60 THEN '30s_60s' WHEN visit_length BETWEEN 61 AND 180 THEN '1m_3m'
  WHEN visit_length BETWEEN 181 AND 600 THEN '3m_10m' WHEN visit_length BETWEEN 601 AND 1800 THEN '10m_30m'
  WHEN visit_length >= 1801 THEN '30m' END"""
_STEP_CASE = """CASE WHEN step_length BETWEEN 1 AND 3 THEN '1_3' WHEN step_length BETWEEN 4 AND 6 THEN '4_6'
  WHEN step_length BETWEEN 7 AND 9 THEN '7_9' WHEN step_length BETWEEN 10 AND 30 THEN '10_30'
  WHEN step_length BETWEEN 31 AND 60 THEN '30_60' WHEN step_length >= 61 THEN '60' END"""

VISIT_LENGTH_BUCKET_SQL = SESSIONS_CTE + f"SELECT session_id, visit_length, {_VISIT_CASE} AS visit_bucket FROM sessions"
STEP_LENGTH_BUCKET_SQL = SESSIONS_CTE + f"SELECT session_id, step_length, {_STEP_CASE} AS step_bucket FROM sessions"

_VISIT_LABELS = ["1s_3s", "4s_6s", "7s_9s", "10s_30s", "30s_60s", "1m_3m", "3m_10m", "10m_30m", "30m"]
_STEP_LABELS = ["1_3", "4_6", "7_9", "10_30", "30_60", "60"]
_BUCKET_COUNTS = ",\n  ".join(
    [f"CAST(count(*) FILTER (WHERE vb = '{b}') AS BIGINT) AS visit_length_{b}_count" for b in _VISIT_LABELS]
    + [f"CAST(count(*) FILTER (WHERE sb = '{b}') AS BIGINT) AS step_length_{b}_count" for b in _STEP_LABELS]
)
SESSION_BUCKET_COUNTS_SQL = (
    COHORT_CTE
    + f"""SELECT CAST(count(*) AS BIGINT) AS session_count,
  {_BUCKET_COUNTS}
FROM (SELECT {_VISIT_CASE} AS vb, {_STEP_CASE} AS sb FROM cohort)"""
)


def _ratio_sql(count: str) -> str:
    return f"CAST(((200 * {count} + session_count) // nullif(2 * session_count, 0)) / 100.0 AS DOUBLE)"


_RATIOS = ",\n  ".join(
    [f"{_ratio_sql(f'visit_length_{b}_count')} AS visit_length_{b}_ratio" for b in _VISIT_LABELS]
    + [f"{_ratio_sql(f'step_length_{b}_count')} AS step_length_{b}_ratio" for b in _STEP_LABELS]
)
SESSION_DISTRIBUTION_SQL = (
    "SELECT session_count,\n  "
    + _RATIOS
    + "\nFROM (\n"
    + SESSION_BUCKET_COUNTS_SQL
    + "\n)"
)

SESSION_STRATA_SQL = COHORT_CTE + "SELECT session_id, start_date, start_hour FROM strata"
HOURLY_SESSION_COUNTS_SQL = COHORT_CTE + "SELECT start_date, start_hour, session_count FROM hourly"
SAMPLE_QUOTAS_SQL = COHORT_CTE + "SELECT start_date, start_hour, session_count, day_count, quota FROM quotas"
STRATIFIED_SAMPLE_SQL = COHORT_CTE + f"SELECT {COHORT_SELECT} FROM sample"
SAMPLE_DETAILS_SQL = (
    COHORT_CTE + f"SELECT {ACTION_SELECT} FROM details WHERE session_id IN (SELECT session_id FROM sample)"
)
TOP_SESSION_DETAILS_SQL = (
    COHORT_CTE
    + """SELECT d.date, d.user_id, d.session_id, d.page_id, d.action_time, d.search_keyword, d.click_category_id,
  d.click_product_id, d.order_category_ids, d.order_product_ids, d.pay_category_ids, d.pay_product_ids, w.category_id
FROM details d JOIN winners w ON d.session_id = w.session_id"""
)
SESSION_DETAILS_SQL = (
    COHORT_CTE
    + f"""SELECT {ACTION_SELECT}, 'sample' AS source FROM details
WHERE session_id IN (SELECT session_id FROM sample)
UNION ALL
SELECT d.date, d.user_id, d.session_id, d.page_id, d.action_time, d.search_keyword, d.click_category_id,
  d.click_product_id, d.order_category_ids, d.order_product_ids, d.pay_category_ids, d.pay_product_ids,
  'top_session' AS source
FROM details d JOIN winners w ON d.session_id = w.session_id"""
)
ACTIONS_BY_KIND_SQL = (
    COHORT_CTE + f"SELECT {ACTION_SELECT} FROM details WHERE click_category_id IS NOT NULL"
)
CATEGORY_MENTIONS_SQL = COHORT_CTE + "SELECT session_id, category_id, kind FROM mentions WHERE category_id IS NOT NULL"
VISITED_CATEGORIES_SQL = COHORT_CTE + "SELECT DISTINCT category_id FROM mentions WHERE category_id IS NOT NULL"
CATEGORY_CLICK_COUNTS_SQL = (
    COHORT_CTE
    + """SELECT click_category_id AS category_id, CAST(count(*) AS BIGINT) AS click_count
FROM details WHERE click_category_id IS NOT NULL GROUP BY 1"""
)
CATEGORY_ORDER_COUNTS_SQL = (
    COHORT_CTE
    + """SELECT category_id, CAST(count(*) AS BIGINT) AS order_count FROM mentions
WHERE kind = 'order' AND category_id IS NOT NULL GROUP BY 1"""
)
CATEGORY_PAY_COUNTS_SQL = (
    COHORT_CTE
    + """SELECT category_id, CAST(count(*) AS BIGINT) AS payment_count FROM mentions
WHERE kind = 'pay' AND category_id IS NOT NULL GROUP BY 1"""
)
CATEGORY_SCORECARD_SQL = COHORT_CTE + "SELECT category_id, click_count, order_count, payment_count FROM scorecard"
RANKED_CATEGORIES_SQL = COHORT_CTE + "SELECT category_id, click_count, order_count, payment_count, rank FROM ranked"
TOP_CATEGORIES_SQL = COHORT_CTE + "SELECT category_id, click_count, order_count, payment_count, rank FROM top_cats"
SESSION_CATEGORY_CLICKS_SQL = COHORT_CTE + "SELECT session_id, category_id, click_count FROM session_clicks"
TOP_CATEGORY_SESSION_CLICKS_SQL = COHORT_CTE + "SELECT session_id, category_id, click_count FROM top_clicks"
TOP_SESSIONS_PER_CATEGORY_SQL = COHORT_CTE + "SELECT category_id, session_id, click_count FROM winners"

DAILY_CATEGORY_SCORECARD_SQL = (
    VALID_ACTIONS_CTE
    + r""",
m AS (
  SELECT date, click_category_id AS category_id, 'click' AS kind FROM actions WHERE click_category_id IS NOT NULL
  UNION ALL SELECT date, unnest(order_category_ids), 'order' FROM actions
  UNION ALL SELECT date, unnest(pay_category_ids), 'pay' FROM actions
)
SELECT date, category_id,
  CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
  CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
  CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS payment_count
FROM m WHERE category_id IS NOT NULL GROUP BY 1, 2"""
)

# Transitions over every valid action, and the default flow 1,2,3,4,5.
TRANSITIONS_CTE = (
    VALID_ACTIONS_CTE
    + r""",
ordered AS (
  SELECT session_id, page_id AS to_page,
    lag(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id NULLS FIRST) AS from_page,
    row_number() OVER (PARTITION BY session_id ORDER BY action_time, page_id NULLS FIRST) AS pos
  FROM actions
),
pairs AS (
  SELECT session_id, from_page, to_page FROM ordered
  WHERE pos > 1 AND from_page IS NOT NULL AND to_page IS NOT NULL
),
steps AS (
  SELECT * FROM (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5)) AS t(step, from_page, to_page)
),
split_views AS (
  SELECT CAST(s.step AS INTEGER) AS step, CAST(s.from_page AS BIGINT) AS from_page,
    CAST(s.to_page AS BIGINT) AS to_page,
    CAST((SELECT count(*) FROM pairs p WHERE p.from_page = s.from_page AND p.to_page = s.to_page) AS BIGINT) AS views
  FROM steps s
),
start_views AS (
  SELECT CAST(1 AS BIGINT) AS start_page, CAST(count(*) FILTER (WHERE page_id = 1) AS BIGINT) AS views FROM actions
),
conversion AS (
  SELECT step, from_page, to_page, views,
    CAST(coalesce(lag(views) OVER (ORDER BY step), (SELECT views FROM start_views)) AS BIGINT) AS base
  FROM split_views
)
"""
)

PAGE_TRANSITIONS_SQL = (
    TRANSITIONS_CTE
    + "SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS transitions FROM pairs GROUP BY 1, 2"
)
FLOW_TRANSITIONS_SQL = (
    TRANSITIONS_CTE
    + """SELECT session_id, from_page, to_page FROM pairs
WHERE (from_page, to_page) IN (SELECT (from_page, to_page) FROM steps)"""
)
PAGE_SPLIT_VIEWS_SQL = TRANSITIONS_CTE + "SELECT step, from_page, to_page, views FROM split_views"
START_PAGE_VIEWS_SQL = TRANSITIONS_CTE + "SELECT start_page, views FROM start_views"
PAGE_CONVERSION_SQL = (
    TRANSITIONS_CTE
    + """SELECT step, from_page, to_page, views, base,
  CAST(((200 * views + base) // nullif(2 * base, 0)) / 100.0 AS DOUBLE) AS rate
FROM conversion"""
)
CONVERSION_SUMMARY_SQL = (
    TRANSITIONS_CTE
    + r""", h AS (
  SELECT step, from_page, to_page, (200 * views + base) // nullif(2 * base, 0) AS hv,
    max(step) OVER (PARTITION BY from_page, to_page) AS last_step
  FROM conversion
)
SELECT string_agg(
  from_page || '_' || to_page || ':' ||
  CASE WHEN hv IS NULL THEN 'null'
       WHEN hv % 100 = 0 THEN (hv // 100) || '.0'
       WHEN hv % 10 = 0 THEN (hv // 100) || '.' || ((hv % 100) // 10)
       ELSE (hv // 100) || '.' || lpad(CAST(hv % 100 AS VARCHAR), 2, '0') END,
  '|' ORDER BY step) AS conversion_rate
FROM h WHERE step = last_step"""
)

# Rows the sink jobs store for task 0 with the default (whole-log, unfiltered) parameters.
SINK_SESSION_STATS_SQL = "SELECT CAST(0 AS BIGINT) AS task_id, * FROM (\n" + SESSION_DISTRIBUTION_SQL + "\n)"
SINK_SESSION_SAMPLE_SQL = (
    COHORT_CTE
    + """SELECT CAST(0 AS BIGINT) AS task_id, session_id, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
  CASE WHEN len(search_keywords) > 0 THEN array_to_string(search_keywords, ',') END AS search_keywords,
  CASE WHEN len(click_category_ids) > 0 THEN array_to_string(click_category_ids, ',') END AS click_category_ids
FROM sample"""
)
SINK_SESSION_DETAIL_SQL = """SELECT CAST(0 AS BIGINT) AS task_id, user_id, session_id, page_id,
  strftime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time, search_keyword, click_category_id, click_product_id,
  array_to_string(order_category_ids, ',') AS order_category_ids,
  array_to_string(order_product_ids, ',') AS order_product_ids,
  array_to_string(pay_category_ids, ',') AS pay_category_ids,
  array_to_string(pay_product_ids, ',') AS pay_product_ids
FROM (
""" + SESSION_DETAILS_SQL + "\n)"
SINK_TOP_CATEGORIES_SQL = (
    COHORT_CTE
    + "SELECT CAST(0 AS BIGINT) AS task_id, category_id, click_count, order_count, payment_count FROM top_cats"
)
SINK_TOP_SESSIONS_SQL = (
    COHORT_CTE + "SELECT CAST(0 AS BIGINT) AS task_id, category_id, session_id, click_count FROM winners"
)
SINK_CONVERSION_SQL = "SELECT CAST(0 AS BIGINT) AS task_id, conversion_rate FROM (\n" + CONVERSION_SUMMARY_SQL + "\n)"

# Keyword counts are exact, so the top 20 (ties by keyword) can be stated directly.
APPROX_TOP_KEYWORDS_SQL = (
    VALID_ACTIONS_CTE
    + """SELECT search_keyword AS keyword, CAST(count(*) AS DOUBLE) AS searches FROM actions
WHERE search_keyword IS NOT NULL GROUP BY 1 ORDER BY searches DESC, keyword ASC LIMIT 20"""
)

# One row per outcome of validating the whole log.
INGEST_ACTIONS_SQL = (
    VALID_ACTIONS_CTE
    + """SELECT coalesce(reason, 'accepted') AS outcome, CAST(count(*) AS BIGINT) AS row_count
FROM classified GROUP BY 1"""
)

# The continuous and incremental jobs, once caught up, equal their batch counterparts over the whole log.
STREAM_INGEST_ACTIONS_SQL = NORMALIZE_ACTIONS_SQL
STREAM_SESSION_SUMMARY_SQL = SESSION_SUMMARY_SQL
SESSION_SUMMARY_UPSERT_SQL = SESSION_SUMMARY_SQL
STREAM_PAGE_TRANSITIONS_SQL = PAGE_TRANSITIONS_SQL
STREAM_CATEGORY_SCORECARD_SQL = (
    VALID_ACTIONS_CTE
    + r""",
m AS (
  SELECT click_category_id AS category_id, 'click' AS kind FROM actions WHERE click_category_id IS NOT NULL
  UNION ALL SELECT unnest(order_category_ids), 'order' FROM actions
  UNION ALL SELECT unnest(pay_category_ids), 'pay' FROM actions
)
SELECT category_id,
  CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
  CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
  CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS payment_count
FROM m WHERE category_id IS NOT NULL GROUP BY 1"""
)

# Typed parameters of every task, parsed from the JSON text with exact-case keys.
TASK_PARAMS_SQL = r"""
WITH base AS (
  SELECT task_id, task_type, task_param,
    CASE WHEN task_param IS NOT NULL AND json_valid(task_param) AND json_type(task_param::JSON) = 'OBJECT'
         THEN task_param::JSON END AS j
  FROM task_info
),
vals AS (
  SELECT task_id, task_type, j,
    json_extract(j, '$."select_start_date"') AS v_start,
    json_extract(j, '$."select_end_date"') AS v_end,
    json_extract(j, '$."min_Age"') AS v_min,
    json_extract(j, '$."max_Age"') AS v_max,
    json_extract(j, '$."occupations"') AS v_occ,
    json_extract(j, '$."cities"') AS v_city,
    json_extract(j, '$."gender"') AS v_gender,
    json_extract(j, '$."keywords"') AS v_kw,
    json_extract(j, '$."categoryIds"') AS v_cat,
    json_extract(j, '$."target_PageFlow"') AS v_flow
  FROM base
),
texts AS (
  SELECT *,
    CASE WHEN json_type(v_start) = 'NULL' THEN NULL WHEN json_type(v_start) IN ('ARRAY', 'OBJECT') THEN v_start::VARCHAR ELSE json_extract_string(v_start, '$') END AS t_start,
    CASE WHEN json_type(v_end) = 'NULL' THEN NULL WHEN json_type(v_end) IN ('ARRAY', 'OBJECT') THEN v_end::VARCHAR ELSE json_extract_string(v_end, '$') END AS t_end,
    CASE WHEN json_type(v_min) IN ('ARRAY', 'OBJECT', 'NULL') THEN NULL ELSE json_extract_string(v_min, '$') END AS t_min,
    CASE WHEN json_type(v_max) IN ('ARRAY', 'OBJECT', 'NULL') THEN NULL ELSE json_extract_string(v_max, '$') END AS t_max,
    CASE WHEN json_type(v_gender) = 'NULL' THEN NULL ELSE json_extract_string(v_gender, '$') END AS t_gender
  FROM vals
),
items AS (
  SELECT *,
    CASE WHEN json_type(v_occ) = 'ARRAY' THEN json_extract_string(v_occ, '$[*]') ELSE string_split(json_extract_string(v_occ, '$'), ',') END AS i_occ,
    CASE WHEN json_type(v_city) = 'ARRAY' THEN json_extract_string(v_city, '$[*]') ELSE string_split(json_extract_string(v_city, '$'), ',') END AS i_city,
    CASE WHEN json_type(v_kw) = 'ARRAY' THEN json_extract_string(v_kw, '$[*]') ELSE string_split(json_extract_string(v_kw, '$'), ',') END AS i_kw,
    CASE WHEN json_type(v_cat) = 'ARRAY' THEN json_extract_string(v_cat, '$[*]') ELSE string_split(json_extract_string(v_cat, '$'), ',') END AS i_cat,
    CASE WHEN json_type(v_flow) = 'ARRAY' THEN json_extract_string(v_flow, '$[*]') ELSE string_split(json_extract_string(v_flow, '$'), ',') END AS i_flow
  FROM texts
),
typed AS (
  SELECT task_id, task_type, j,
    CASE WHEN regexp_full_match(t_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t_start, '%Y-%m-%d') AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(t_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t_end, '%Y-%m-%d') AS DATE) END AS end_date,
    CASE WHEN regexp_full_match(t_min, '-?[0-9]+') THEN try_cast(t_min AS INTEGER) END AS lo,
    CASE WHEN regexp_full_match(t_max, '-?[0-9]+') THEN try_cast(t_max AS INTEGER) END AS hi,
    nullif(list_filter(i_occ, lambda x: x IS NOT NULL AND x <> ''), []) AS occupations,
    nullif(list_filter(i_city, lambda x: x IS NOT NULL AND x <> ''), []) AS cities,
    nullif(t_gender, '') AS gender,
    nullif(list_filter(i_kw, lambda x: x IS NOT NULL AND x <> ''), []) AS keywords,
    list_transform(list_filter(i_cat, lambda x: regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL), lambda x: CAST(x AS BIGINT)) AS category_ids,
    list_transform(list_filter(i_flow, lambda x: regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL), lambda x: CAST(x AS BIGINT)) AS page_flow
  FROM items
)
SELECT task_id, task_type, start_date, end_date,
  CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN lo END AS min_age,
  CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN hi END AS max_age,
  occupations, cities, gender, keywords, category_ids, page_flow,
  CASE WHEN j IS NULL THEN 'bad_json'
       WHEN start_date IS NULL OR end_date IS NULL THEN 'no_dates'
       WHEN task_type = 'page' AND coalesce(len(page_flow), 0) < 2 THEN 'bad_flow' END AS problem
FROM typed
"""
