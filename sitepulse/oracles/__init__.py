"""Reference SQL (DuckDB dialect) stating what some jobs return.

The statements read the raw tables as views of the same names and parse
the log lines with their own SQL, sharing no code with the Spark jobs, so
comparing the two checks the parsing rules as well as the aggregations.
Processing times are left out, as they differ by design.
"""

from __future__ import annotations

# Parsing of the three logs and the range file. Lists are 1-based here.
_PARSE = r"""
ranges AS (
  SELECT CAST(string_split(line, '|')[2] AS BIGINT) AS start_value,
         CAST(string_split(line, '|')[3] AS BIGINT) AS end_value,
         string_split(line, '|')[5] AS city
  FROM ip_ranges
),
split_lines AS (
  SELECT k.kind, k.file_name, k.line,
         nullif(replace(substr(regexp_extract(k.file_name, '(\d{4})-(\d{2})-(\d{2})\.log$', 0), 1, 10), '-', ''), '') AS day,
         string_split(regexp_replace(k.line, '\|+$', ''), '|') AS f
  FROM (
    SELECT 'login' AS kind, file_name, line FROM login_lines
    UNION ALL SELECT 'newAction', file_name, line FROM action_lines
    UNION ALL SELECT 'overtime', file_name, line FROM timeout_lines
  ) k
),
tokens AS (
  SELECT *,
         string_split(rtrim(f[1], ' '), ' ')[-1] AS ts,
         coalesce(regexp_extract_all(coalesce(f[2], ''), '[A-Za-z]+/[0-9]+(?:[.][0-9]+)+'), []) AS tok
  FROM split_lines
),
checked AS (
  SELECT *,
    coalesce(length(ts) = 13, false) AND len(tok) >= 3 AS common_ok,
    string_split(f[10], '=')[2] AS pages_txt,
    string_split(f[11], '=')[2] AS backups_txt,
    CASE WHEN length(f[11]) >= 2 THEN left(f[11], length(f[11]) - 2) END AS action_ms_txt,
    CASE WHEN length(f[13]) > 3 THEN left(f[13], length(f[13]) - 2) END AS login_ms_txt
  FROM tokens
),
accepted AS (
  SELECT * FROM checked
  WHERE common_ok AND (
    (kind = 'login' AND len(f) = 13
      AND regexp_full_match(f[3], '[+-]?[0-9]+[.][+-]?[0-9]+[.][+-]?[0-9]+[.][+-]?[0-9]+[.]?')
      AND f[5] <> 'null' AND f[7] <> 'null'
      AND coalesce(regexp_full_match(pages_txt, '[+-]?[0-9]+') AND TRY_CAST(pages_txt AS INTEGER) IS NOT NULL, false)
      AND coalesce(regexp_full_match(backups_txt, '[+-]?[0-9]+') AND TRY_CAST(backups_txt AS INTEGER) IS NOT NULL, false)
      AND NOT regexp_full_match(f[12], '=+')
      AND length(f[13]) >= 2
      AND (length(f[13]) <= 3 OR coalesce(regexp_full_match(login_ms_txt, '[+-]?[0-9]+') AND TRY_CAST(login_ms_txt AS BIGINT) IS NOT NULL, false)))
    OR (kind = 'newAction' AND len(f) = 11 AND length(f[9]) >= 3
      AND coalesce(regexp_full_match(action_ms_txt, '[+-]?[0-9]+') AND TRY_CAST(action_ms_txt AS BIGINT) IS NOT NULL, false))
    OR (kind = 'overtime' AND len(f) = 10 AND f[7] <> 'null')
  )
),
common AS (
  SELECT kind, day, f, ts AS timestamp,
         split_part(tok[3], '/', 1) AS browser_type, split_part(tok[3], '/', 2) AS browser_version,
         f[3] AS ip, f[4] AS user_name, f[5] AS site_id, f[6] AS channel, f[7] AS site_domain, f[8] AS site_create_name,
         pages_txt, backups_txt, login_ms_txt, action_ms_txt
  FROM accepted
),
ip_parts AS (
  SELECT *, string_split(regexp_replace(ip, '[.]$', ''), '.') AS p FROM common WHERE kind = 'login'
),
logins AS (
  SELECT l.timestamp, l.browser_type, l.browser_version, l.ip, coalesce(r.city, '未知') AS city, l.user_name, l.site_id,
         l.channel, l.site_domain, l.site_create_name, l.f[9] AS login_method,
         CAST(l.pages_txt AS INTEGER) AS page_num, CAST(l.backups_txt AS INTEGER) AS backup_num,
         coalesce(string_split(l.f[12], '=')[2], '') AS theme,
         coalesce(CAST(l.login_ms_txt AS BIGINT), 0) AS load_time, l.day
  FROM (SELECT *, CAST(p[1] AS BIGINT) * 16777216 + CAST(p[2] AS BIGINT) * 65536 + CAST(p[3] AS BIGINT) * 256 + CAST(p[4] AS BIGINT) AS ip_value
        FROM ip_parts) l
  LEFT JOIN ranges r ON l.ip_value BETWEEN r.start_value AND r.end_value
),
login_facts AS (
  SELECT *, CASE WHEN load_time = 0 THEN 0 WHEN load_time < 10000 THEN 1 ELSE 2 END AS load_time_mark FROM logins
),
action_facts AS (
  SELECT timestamp, browser_type, browser_version, ip, user_name, site_id, channel, site_domain, site_create_name,
         f[9] AS method_name, f[10] AS method_params, CAST(action_ms_txt AS BIGINT) AS method_time, day
  FROM common WHERE kind = 'newAction'
),
error_facts AS (
  SELECT timestamp, browser_type, browser_version, ip, user_name, site_id, channel, site_domain, site_create_name,
         f[9] AS page_link, f[10] AS error_info, day
  FROM common WHERE kind = 'overtime'
),
channels AS (
  SELECT CAST(id AS VARCHAR) AS id, name AS channel_name, unittype AS channel FROM product_lines
),
first_login AS (
  SELECT site_domain, user_name, ip, city, channel, day,
         row_number() OVER (PARTITION BY site_domain ORDER BY day, timestamp, user_name NULLS LAST, ip NULLS LAST,
                            city NULLS LAST, channel NULLS LAST) AS rk
  FROM logins
),
registrations AS (
  SELECT user_name, ip, city, channel, site_domain, day FROM first_login fl
  WHERE rk = 1 AND NOT EXISTS (SELECT 1 FROM site_registry s WHERE s.site_domain = fl.site_domain AND s.day < fl.day)
),
active AS (
  SELECT channel, substr(day, 1, 6) AS month, count(DISTINCT site_domain) AS activity_count_day, day
  FROM login_facts GROUP BY day, channel
),
fault_rates AS (
  SELECT o.channel, substr(o.day, 1, 6) AS month, coalesce(e.n, 0) AS error_cnt, o.n AS operate_cnt,
         coalesce(e.n, 0) / o.n AS fault_rate_day, o.day
  FROM (SELECT day, channel, count(DISTINCT site_domain) AS n FROM action_facts GROUP BY ALL) o
  LEFT JOIN (SELECT day, channel, count(DISTINCT site_domain) AS n FROM error_facts GROUP BY ALL) e
  ON o.day = e.day AND o.channel = e.channel
),
deletions AS (
  SELECT timestamp, browser_type, browser_version, ip, user_name, site_id, channel, site_domain, site_create_name,
         string_split(string_split(method_params, ',')[2], '=')[2] AS page_name, method_time,
         CASE WHEN regexp_full_match(substr(timestamp, 1, 10), '[+-]?[0-9]+')
              THEN strftime(make_timestamp(CAST(substr(timestamp, 1, 10) AS BIGINT) * 1000000), '%m-%d-%H:%M:%S') END AS delete_time,
         day
  FROM action_facts WHERE method_name = '/page/deletePage'
),
registry AS (
  SELECT site_domain, day FROM site_registry UNION ALL SELECT site_domain, day FROM registrations
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY day, site_domain ORDER BY timestamp DESC, channel NULLS LAST,
         site_create_name NULLS LAST, load_time_mark NULLS LAST, browser_type NULLS LAST, browser_version NULLS LAST,
         page_num NULLS LAST, backup_num NULLS LAST, theme NULLS LAST) AS rk
  FROM login_facts
),
site_list AS (
  SELECT l.channel, l.site_domain, l.site_create_name, l.load_time_mark,
         CASE WHEN EXISTS (SELECT 1 FROM error_facts e WHERE e.day = l.day AND e.site_domain = l.site_domain) THEN 1 ELSE 0 END AS load_error_mark,
         l.browser_type, l.browser_version, l.page_num, l.backup_num,
         CASE WHEN regexp_full_match(substr(l.timestamp, 1, 10), '[+-]?[0-9]+')
              THEN strftime(make_timestamp(CAST(substr(l.timestamp, 1, 10) AS BIGINT) * 1000000), '%m-%d-%H:%M') END AS last_login,
         l.theme, r.day AS start_date, l.day
  FROM latest l LEFT JOIN registry r ON r.site_domain = l.site_domain AND r.day <= l.day
  WHERE l.rk = 1
),
run_days AS (
  SELECT DISTINCT day FROM split_lines WHERE kind = 'login'
),
new_counts AS (
  SELECT channel, substr(day, 1, 6) AS month, count(*) AS site_count_day, day FROM registrations GROUP BY day, channel
),
totals AS (
  SELECT n.channel, max(n.month) AS month, CAST(sum(n.site_count_day) AS BIGINT) AS site_count_day, d.day
  FROM run_days d JOIN new_counts n ON n.day <= d.day GROUP BY d.day, n.channel
),
daily_site_total AS (
  SELECT t.channel, c.channel_name, t.month, t.site_count_day, t.day FROM totals t LEFT JOIN channels c ON t.channel = c.channel
),
daily_activity AS (
  SELECT a.channel, c.channel_name, a.month, a.activity_count_day, a.day FROM active a LEFT JOIN channels c ON a.channel = c.channel
),
daily_fault_rate AS (
  SELECT r.channel, c.channel_name, r.month, r.error_cnt, r.operate_cnt, r.fault_rate_day, r.day
  FROM fault_rates r LEFT JOIN channels c ON r.channel = c.channel
),
monthly_site_total AS (
  SELECT t.channel, t.channel_name, CAST(sum(t.site_count_day) AS BIGINT) AS site_count_mth, substr(t.day, 1, 6) AS month
  FROM daily_site_total t
  JOIN (SELECT max(day) AS day FROM run_days GROUP BY substr(day, 1, 6)) last ON t.day = last.day
  GROUP BY substr(t.day, 1, 6), t.channel, t.channel_name
),
monthly_activity AS (
  SELECT channel, channel_name, CAST(floor(avg(activity_count_day)) AS BIGINT) AS activity_count_mth, substr(day, 1, 6) AS month
  FROM daily_activity GROUP BY substr(day, 1, 6), channel, channel_name
),
monthly_fault_rate AS (
  SELECT channel, channel_name, avg(fault_rate_day) AS fault_rate_mth, substr(day, 1, 6) AS month
  FROM daily_fault_rate GROUP BY substr(day, 1, 6), channel, channel_name
),
cleaned_days AS (
  SELECT 'login' AS kind, site_domain, day, timestamp FROM logins
  UNION ALL SELECT 'newAction', site_domain, day, timestamp FROM action_facts
  UNION ALL SELECT 'overtime', site_domain, day, timestamp FROM error_facts
)
"""


def with_parsed(select: str) -> str:
    """``select`` preceded by the parsing and derived-table CTEs above."""
    return _with(select)


def _with(select: str) -> str:
    body = select.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + _PARSE.strip() + ",\n" + body[5:] + "\n"
    return "WITH " + _PARSE.strip() + "\n" + body + "\n"


BUILD_LOGIN_FACTS_SQL = _with(
    """
SELECT timestamp, browser_type, browser_version, ip, city, user_name, site_id, channel, site_domain, site_create_name,
       login_method, page_num, backup_num, theme, load_time, load_time_mark, day
FROM login_facts
"""
)

BUILD_ACTION_FACTS_SQL = _with("SELECT * FROM action_facts")

BUILD_ERROR_FACTS_SQL = _with("SELECT * FROM error_facts")

BUILD_PAGE_DELETIONS_SQL = _with(
    """
SELECT timestamp, browser_type, browser_version, ip, user_name, site_id, channel, site_domain, site_create_name,
       string_split(string_split(method_params, ',')[2], '=')[2] AS page_name, method_time,
       CASE WHEN regexp_full_match(substr(timestamp, 1, 10), '[+-]?[0-9]+')
            THEN strftime(make_timestamp(CAST(substr(timestamp, 1, 10) AS BIGINT) * 1000000), '%m-%d-%H:%M:%S') END AS delete_time,
       day
FROM action_facts WHERE method_name = '/page/deletePage'
"""
)

REJECT_SUMMARY_SQL = _with(
    """
SELECT s.kind, s.day, s.n AS input_lines, coalesce(a.n, 0) AS accepted_lines, s.n - coalesce(a.n, 0) AS rejected_lines
FROM (SELECT kind, day, count(*) AS n FROM split_lines GROUP BY ALL) s
LEFT JOIN (SELECT kind, day, count(*) AS n FROM accepted GROUP BY ALL) a ON s.kind = a.kind AND s.day = a.day
"""
)

COUNT_ACTIVE_SITES_SQL = _with("SELECT * FROM active")

COMPUTE_FAULT_RATES_SQL = _with("SELECT * FROM fault_rates")

REPORT_DAILY_FAULT_RATE_SQL = _with(
    """
SELECT r.channel, c.channel_name, r.month, r.error_cnt, r.operate_cnt, r.fault_rate_day, r.day
FROM fault_rates r LEFT JOIN channels c ON r.channel = c.channel
"""
)

REPORT_DAILY_ACTIVITY_SQL = _with(
    """
SELECT a.channel, c.channel_name, a.month, a.activity_count_day, a.day
FROM active a LEFT JOIN channels c ON a.channel = c.channel
"""
)

REGISTER_NEW_SITES_SQL = _with("SELECT * FROM registrations")

COUNT_NEW_SITES_SQL = _with(
    "SELECT channel, substr(day, 1, 6) AS month, count(*) AS site_count_day, day FROM registrations GROUP BY day, channel"
)

GEOLOCATE_IPS_SQL = _with(
    """
SELECT DISTINCT l.ip,
       CAST(string_split(regexp_replace(l.ip, '[.]$', ''), '.')[1] AS BIGINT) * 16777216
       + CAST(string_split(regexp_replace(l.ip, '[.]$', ''), '.')[2] AS BIGINT) * 65536
       + CAST(string_split(regexp_replace(l.ip, '[.]$', ''), '.')[3] AS BIGINT) * 256
       + CAST(string_split(regexp_replace(l.ip, '[.]$', ''), '.')[4] AS BIGINT) AS ip_value,
       l.city
FROM logins l
"""
)

UNKNOWN_CITY_RATE_SQL = _with(
    """
SELECT day, count(*) AS logins, count(*) FILTER (WHERE city = '未知') AS unknown,
       count(*) FILTER (WHERE city = '未知') / count(*) AS unknown_share
FROM logins GROUP BY day
"""
)

METHOD_USAGE_DAILY_SQL = _with(
    """
SELECT day, method_name, count(*) AS calls, count(DISTINCT site_domain) AS sites,
       CAST(sum(method_time) AS BIGINT) AS total_time, max(method_time) AS max_time
FROM action_facts GROUP BY day, method_name
"""
)

USER_SITE_COUNTS_SQL = _with(
    """
SELECT user_name, count(DISTINCT site_domain) AS sites, count(DISTINCT ip) AS ips, count(*) AS logins,
       count(DISTINCT day) AS days
FROM logins GROUP BY user_name
"""
)

TOP_SITES_BY_ACTIONS_SQL = _with(
    """
SELECT CAST(row_number() OVER (ORDER BY actions DESC, site_domain) AS INTEGER) AS rank, site_domain, actions
FROM (SELECT site_domain, count(*) AS actions FROM action_facts
      WHERE site_domain <> '' AND site_domain <> 'null' GROUP BY site_domain)
QUALIFY rank <= 100
"""
)

DUPLICATE_LINE_COUNTS_SQL = _with(
    """
SELECT kind, day, count(*) AS lines, count(DISTINCT (file_name, line)) AS distinct_lines,
       count(*) - count(DISTINCT (file_name, line)) AS repeated_lines
FROM split_lines GROUP BY kind, day
"""
)

LOAD_TIME_MARKS_DAILY_SQL = _with(
    """
SELECT day, channel, count(*) FILTER (WHERE load_time_mark = 0) AS mark0, count(*) FILTER (WHERE load_time_mark = 1) AS mark1,
       count(*) FILTER (WHERE load_time_mark = 2) AS mark2, avg(load_time) AS avg_load_time
FROM login_facts GROUP BY day, channel
"""
)

REPORT_NEW_SITES_BY_CITY_SQL = _with(
    """
SELECT r.channel, c.channel_name, r.city, r.n AS user_dis_count, r.day
FROM (SELECT day, channel, city, count(*) AS n FROM registrations GROUP BY ALL) r LEFT JOIN channels c ON r.channel = c.channel
"""
)

REPORT_SITE_ERRORS_SQL = _with(
    """
SELECT e.channel, c.channel_name, e.site_domain, e.page_link, e.error_info,
       CASE WHEN regexp_full_match(substr(e.timestamp, 1, 10), '[+-]?[0-9]+')
            THEN strftime(make_timestamp(CAST(substr(e.timestamp, 1, 10) AS BIGINT) * 1000000), '%m-%d-%H:%M') END AS error_time,
       e.day
FROM error_facts e LEFT JOIN channels c ON e.channel = c.channel
"""
)

REPORT_PAGE_DELETIONS_SQL = _with(
    """
SELECT d.channel, c.channel_name, d.site_domain, d.page_name, d.delete_time, d.day
FROM deletions d LEFT JOIN channels c ON d.channel = c.channel
"""
)

BUILD_SITE_LIST_SQL = _with("SELECT * FROM site_list")

REPORT_SITE_LIST_SQL = _with(
    """
SELECT s.channel, c.channel_name, s.site_domain, s.site_create_name, s.load_time_mark, s.load_error_mark, s.browser_type,
       s.browser_version, s.page_num, s.backup_num, s.last_login, s.theme, s.start_date, s.day
FROM site_list s LEFT JOIN channels c ON s.channel = c.channel
"""
)

REPORT_DAILY_SITE_TOTAL_SQL = _with("SELECT * FROM daily_site_total")

REPORT_MONTHLY_SITE_TOTAL_SQL = _with("SELECT * FROM monthly_site_total")

REPORT_MONTHLY_ACTIVITY_SQL = _with("SELECT * FROM monthly_activity")

REPORT_MONTHLY_FAULT_RATE_SQL = _with("SELECT * FROM monthly_fault_rate")

FIRST_LOGIN_PER_SITE_SQL = _with(
    """
SELECT site_domain, timestamp, day, user_name, ip, city, channel FROM (
  SELECT *, row_number() OVER (PARTITION BY site_domain ORDER BY timestamp, day, user_name NULLS LAST, ip NULLS LAST,
                               city NULLS LAST, channel NULLS LAST) AS rk
  FROM logins) WHERE rk = 1
"""
)

LATEST_LOGIN_PER_SITE_SQL = _with(
    """
SELECT day, site_domain, timestamp, channel, user_name, ip, city, load_time, load_time_mark, theme FROM (
  SELECT *, row_number() OVER (PARTITION BY day, site_domain ORDER BY timestamp DESC, channel NULLS LAST, user_name NULLS LAST,
                               ip NULLS LAST, city NULLS LAST, load_time NULLS LAST, load_time_mark NULLS LAST, theme NULLS LAST) AS rk
  FROM login_facts) WHERE rk = 1
"""
)

SITE_FIRST_LAST_SEEN_SQL = _with(
    """
SELECT s.site_domain, s.first_day, s.last_day, s.active_days, r.registered_day
FROM (SELECT site_domain, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days
      FROM cleaned_days GROUP BY site_domain) s
LEFT JOIN (SELECT site_domain, min(day) AS registered_day FROM registry GROUP BY site_domain) r ON s.site_domain = r.site_domain
"""
)

PAGE_DELETIONS_BY_SITE_SQL = _with(
    """
SELECT site_domain, count(*) AS deletions, count(DISTINCT page_name) AS named_pages,
       count(*) FILTER (WHERE page_name IS NULL) AS unnamed, min(day) AS first_day, max(day) AS last_day
FROM deletions GROUP BY site_domain
"""
)

BROWSER_MIX_DAILY_SQL = _with(
    """
SELECT day, browser_type, browser_version, count(*) AS logins, count(DISTINCT site_domain) AS sites
FROM logins GROUP BY day, browser_type, browser_version
"""
)

HOURLY_ACTIVITY_SQL = _with(
    """
SELECT day, CAST(((CAST(timestamp AS BIGINT) % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour,
       count(*) FILTER (WHERE kind = 'login') AS logins, count(*) FILTER (WHERE kind = 'newAction') AS actions,
       count(*) FILTER (WHERE kind = 'overtime') AS timeouts
FROM cleaned_days WHERE regexp_full_match(timestamp, '[+-]?[0-9]+')
GROUP BY ALL
"""
)

LATE_LINE_REPORT_SQL = _with(
    """
SELECT kind, day, lag_days, count(*) AS lines FROM (
  SELECT kind, day,
         CAST(date_diff('day', CAST(make_timestamp(CAST(timestamp AS BIGINT) * 1000) AS DATE), strptime(day, '%Y%m%d')::DATE) AS INTEGER) AS lag_days
  FROM cleaned_days WHERE regexp_full_match(timestamp, '[+-]?[0-9]+'))
WHERE lag_days <> 0 GROUP BY ALL
"""
)

LOGINS_BY_CITY_DAILY_SQL = _with(
    """
SELECT day, city, count(*) AS logins, count(DISTINCT site_domain) AS sites, count(DISTINCT user_name) AS users
FROM logins GROUP BY day, city
"""
)

UNNAMED_CHANNELS_SQL = _with(
    """
SELECT coalesce(l.channel, d.channel) AS channel, coalesce(l.n, 0) AS log_rows, coalesce(d.n, 0) AS dim_rows,
       coalesce(d.names, 0) AS distinct_names
FROM (SELECT channel, count(*) AS n FROM common GROUP BY channel) l
FULL OUTER JOIN (SELECT channel, count(*) AS n, count(DISTINCT channel_name) AS names FROM channels GROUP BY channel) d
  ON l.channel IS NOT DISTINCT FROM d.channel
WHERE coalesce(d.n, 0) <> 1 OR coalesce(d.names, 0) <> 1
"""
)

DUPLICATE_REGISTRATIONS_SQL = _with(
    """
SELECT site_domain, count(*) AS registrations, min(day) AS first_day, max(day) AS last_day
FROM registry GROUP BY site_domain HAVING count(DISTINCT day) >= 2
"""
)

PARSE_USER_AGENTS_SQL = _with(
    """
SELECT agent, CAST(len(t) AS INTEGER) AS token_count,
       CASE WHEN len(t) >= 3 THEN split_part(t[3], '/', 1) END AS browser_type,
       CASE WHEN len(t) >= 3 THEN split_part(t[3], '/', 2) END AS browser_version
FROM (SELECT DISTINCT f[2] AS agent FROM split_lines WHERE len(f) >= 2) a,
     LATERAL (SELECT regexp_extract_all(a.agent, '[A-Za-z]+/[0-9]+(?:[.][0-9]+)+') AS t)
"""
)

REFRESH_CHANNELS_SQL = """
SELECT CAST(id AS VARCHAR) AS id, name AS channel_name, unittype AS channel, product, productid, manager, apitype FROM product_lines
"""

SCAN_LOG_FILES_SQL = _with("SELECT kind, day, file_name, line FROM split_lines")

SITE_ACTIVITY_PROFILE_SQL = _with(
    """
SELECT c.site_domain, c.logins, c.actions, c.timeouts, l.channel AS latest_channel,
       CASE WHEN c.actions > 0 THEN c.timeouts / c.actions END AS errors_per_action
FROM (SELECT site_domain, count(*) FILTER (WHERE kind = 'login') AS logins, count(*) FILTER (WHERE kind = 'newAction') AS actions,
             count(*) FILTER (WHERE kind = 'overtime') AS timeouts FROM cleaned_days GROUP BY site_domain) c
LEFT JOIN (SELECT site_domain, channel FROM (
             SELECT site_domain, channel, row_number() OVER (PARTITION BY site_domain ORDER BY day DESC, timestamp DESC, channel NULLS LAST) AS rk
             FROM logins) WHERE rk = 1) l ON c.site_domain = l.site_domain
"""
)

SITE_GROWTH_MONTHLY_SQL = _with(
    """
SELECT month, channel, new_sites, CAST(sum(new_sites) OVER (PARTITION BY channel ORDER BY month) AS BIGINT) AS total_new_sites, active_sites
FROM (
  SELECT coalesce(n.month, a.month) AS month, coalesce(n.channel, a.channel) AS channel,
         coalesce(n.n, 0) AS new_sites, coalesce(a.n, 0) AS active_sites
  FROM (SELECT substr(day, 1, 6) AS month, channel, count(*) AS n FROM registrations GROUP BY ALL) n
  FULL OUTER JOIN (SELECT substr(day, 1, 6) AS month, channel, count(DISTINCT site_domain) AS n FROM logins GROUP BY ALL) a
    ON n.month = a.month AND n.channel = a.channel)
"""
)

CHANNEL_DAILY_DASHBOARD_SQL = _with(
    """
WITH keys AS (
  SELECT day, channel FROM active UNION SELECT day, channel FROM new_counts
  UNION SELECT day, channel FROM totals UNION SELECT day, channel FROM fault_rates)
SELECT k.day, k.channel, a.activity_count_day AS active_sites, n.site_count_day AS new_sites, t.site_count_day AS site_total,
       f.error_cnt, f.operate_cnt, f.fault_rate_day
FROM keys k
LEFT JOIN active a ON a.day = k.day AND a.channel = k.channel
LEFT JOIN new_counts n ON n.day = k.day AND n.channel = k.channel
LEFT JOIN totals t ON t.day = k.day AND t.channel = k.channel
LEFT JOIN fault_rates f ON f.day = k.day AND f.channel = k.channel
"""
)

MONTHLY_CHANNEL_DASHBOARD_SQL = _with(
    """
WITH keys AS (
  SELECT month, channel, channel_name FROM monthly_site_total UNION SELECT month, channel, channel_name FROM monthly_activity
  UNION SELECT month, channel, channel_name FROM monthly_fault_rate)
SELECT k.month, k.channel, k.channel_name, s.site_count_mth, a.activity_count_mth, f.fault_rate_mth
FROM keys k
LEFT JOIN monthly_site_total s ON s.month = k.month AND s.channel = k.channel AND s.channel_name IS NOT DISTINCT FROM k.channel_name
LEFT JOIN monthly_activity a ON a.month = k.month AND a.channel = k.channel AND a.channel_name IS NOT DISTINCT FROM k.channel_name
LEFT JOIN monthly_fault_rate f ON f.month = k.month AND f.channel = k.channel AND f.channel_name IS NOT DISTINCT FROM k.channel_name
"""
)

FAULT_RATE_ANOMALIES_SQL = _with(
    """
SELECT day, channel, fault_rate_day, baseline_mean, baseline_sd FROM (
  SELECT day, channel, fault_rate_day,
         count(*) OVER w AS n, avg(fault_rate_day) OVER w AS baseline_mean, stddev_pop(fault_rate_day) OVER w AS baseline_sd
  FROM fault_rates WINDOW w AS (PARTITION BY channel ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
WHERE n = 7 AND fault_rate_day > baseline_mean + 3 * baseline_sd
"""
)

SITE_LOGIN_STREAKS_SQL = _with(
    """
SELECT site_domain, CAST(streak_days AS INTEGER) AS streak_days, streak_start, CAST(login_days AS INTEGER) AS login_days FROM (
  SELECT site_domain, count(*) AS streak_days, min(day) AS streak_start,
         sum(count(*)) OVER (PARTITION BY site_domain) AS login_days,
         row_number() OVER (PARTITION BY site_domain ORDER BY count(*) DESC, min(day)) AS rk
  FROM (SELECT site_domain, day,
               strptime(day, '%Y%m%d')::DATE - CAST(row_number() OVER (PARTITION BY site_domain ORDER BY day) AS INTEGER) AS island
        FROM (SELECT DISTINCT site_domain, day FROM logins))
  GROUP BY site_domain, island)
WHERE rk = 1
"""
)

INACTIVE_SITES_SQL = _with(
    """
WITH span AS (SELECT max(day) AS as_of FROM run_days),
recent AS (
  SELECT DISTINCT site_domain FROM logins, span
  WHERE day <= as_of AND day >= strftime(strptime(as_of, '%Y%m%d') - INTERVAL 29 DAY, '%Y%m%d'))
SELECT r.site_domain, r.registered_day, l.last_login_day
FROM (SELECT site_domain, min(day) AS registered_day FROM registry GROUP BY site_domain) r
LEFT JOIN (SELECT site_domain, max(day) AS last_login_day FROM logins GROUP BY site_domain) l ON r.site_domain = l.site_domain
WHERE r.site_domain NOT IN (SELECT site_domain FROM recent)
"""
)

NEW_SITE_RETENTION_SQL = _with(
    """
WITH reg AS (SELECT site_domain, strptime(day, '%Y%m%d')::DATE AS r FROM registrations),
seen AS (SELECT DISTINCT site_domain, strptime(day, '%Y%m%d')::DATE AS d FROM logins),
flags AS (
  SELECT reg.site_domain, reg.r,
         max(CASE WHEN s.d - reg.r BETWEEN 1 AND 7 THEN 1 ELSE 0 END) AS w1,
         max(CASE WHEN s.d - reg.r BETWEEN 8 AND 14 THEN 1 ELSE 0 END) AS w2,
         max(CASE WHEN s.d - reg.r BETWEEN 22 AND 28 THEN 1 ELSE 0 END) AS w4
  FROM reg LEFT JOIN seen s ON s.site_domain = reg.site_domain GROUP BY reg.site_domain, reg.r)
SELECT strftime(date_trunc('week', r), '%Y%m%d') AS cohort_week, count(*) AS cohort_size,
       CAST(sum(w1) AS BIGINT) AS active_w1, CAST(sum(w2) AS BIGINT) AS active_w2, CAST(sum(w4) AS BIGINT) AS active_w4,
       sum(w1) / count(*) AS w1_rate
FROM flags GROUP BY ALL
"""
)

MERGE_SITE_LISTS_SQL = _with(
    """
SELECT site_domain, start_date,
       arg_max(channel, day) FILTER (WHERE channel IS NOT NULL) AS channel,
       arg_max(site_create_name, day) FILTER (WHERE site_create_name IS NOT NULL) AS site_create_name,
       arg_max(load_time_mark, day) FILTER (WHERE load_time_mark IS NOT NULL) AS load_time_mark,
       arg_max(load_error_mark, day) FILTER (WHERE load_error_mark IS NOT NULL) AS load_error_mark,
       arg_max(browser_type, day) FILTER (WHERE browser_type IS NOT NULL) AS browser_type,
       arg_max(browser_version, day) FILTER (WHERE browser_version IS NOT NULL) AS browser_version,
       arg_max(page_num, day) FILTER (WHERE page_num IS NOT NULL) AS page_num,
       arg_max(backup_num, day) FILTER (WHERE backup_num IS NOT NULL) AS backup_num,
       arg_max(last_login, day) FILTER (WHERE last_login IS NOT NULL) AS last_login,
       arg_max(theme, day) FILTER (WHERE theme IS NOT NULL) AS theme,
       max(day) AS last_day
FROM site_list GROUP BY site_domain, start_date
"""
)

TIMEOUT_LOAD_DURATIONS_SQL = _with(
    """
WITH d AS (
  SELECT day, channel,
         CASE WHEN json_valid(error_info) AND json_type(error_info) = 'OBJECT'
                   AND json_type(error_info, '$.navigationStart') IN ('BIGINT', 'UBIGINT')
                   AND json_type(error_info, '$.loadEventEnd') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(error_info, '$.loadEventEnd') AS BIGINT)
                   - CAST(json_extract_string(error_info, '$.navigationStart') AS BIGINT) END AS duration
  FROM error_facts),
ranked AS (
  SELECT day, channel, duration,
         count(*) OVER (PARTITION BY day, channel ORDER BY duration RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY day, channel) AS n
  FROM d WHERE duration IS NOT NULL)
SELECT s.day, s.channel, s.timeouts, s.parsed, m.median_ms, s.max_ms
FROM (SELECT day, channel, count(*) AS timeouts, count(duration) AS parsed, max(duration) AS max_ms FROM d GROUP BY ALL) s
LEFT JOIN (SELECT day, channel, min(duration) AS median_ms FROM ranked WHERE le * 2 >= n GROUP BY ALL) m
  ON s.day = m.day AND s.channel = m.channel
"""
)

LOGIN_METHODS_DAILY_SQL = _with(
    """
SELECT day, channel, login_method, count(*) AS logins, count(DISTINCT site_domain) AS sites, count(DISTINCT user_name) AS users
FROM logins GROUP BY day, channel, login_method
"""
)

SITE_HEALTH_DAILY_SQL = _with(
    """
WITH l AS (SELECT day, site_domain, count(*) AS logins, count(*) FILTER (WHERE load_time_mark = 2) AS slow_logins,
                  avg(load_time) AS avg_load_time FROM login_facts GROUP BY ALL),
a AS (SELECT day, site_domain, count(*) AS actions FROM action_facts GROUP BY ALL),
e AS (SELECT day, site_domain, count(*) AS timeouts FROM error_facts GROUP BY ALL),
d AS (SELECT day, site_domain, count(*) AS deletions FROM deletions GROUP BY ALL),
k AS (SELECT day, site_domain FROM l UNION SELECT day, site_domain FROM a UNION SELECT day, site_domain FROM e
      UNION SELECT day, site_domain FROM d)
SELECT k.day, k.site_domain, coalesce(l.logins, 0) AS logins, coalesce(l.slow_logins, 0) AS slow_logins, l.avg_load_time,
       coalesce(a.actions, 0) AS actions, coalesce(e.timeouts, 0) AS timeouts,
       CASE WHEN a.actions > 0 THEN coalesce(e.timeouts, 0) / a.actions END AS timeouts_per_action,
       coalesce(d.deletions, 0) AS deletions
FROM k
LEFT JOIN l ON l.day = k.day AND l.site_domain = k.site_domain
LEFT JOIN a ON a.day = k.day AND a.site_domain = k.site_domain
LEFT JOIN e ON e.day = k.day AND e.site_domain = k.site_domain
LEFT JOIN d ON d.day = k.day AND d.site_domain = k.site_domain
"""
)

CHANNEL_MIX_MONTHLY_SQL = _with(
    """
    SELECT month, channel, new_sites, active_sites, faulty_sites,
           new_sites / nullif(sum(new_sites) OVER m, 0) AS new_share,
           active_sites / nullif(sum(active_sites) OVER m, 0) AS active_share,
           faulty_sites / nullif(sum(faulty_sites) OVER m, 0) AS faulty_share
    FROM (
      SELECT month, channel, sum(n) AS new_sites, sum(a) AS active_sites, sum(f) AS faulty_sites
      FROM (
        SELECT substr(day, 1, 6) AS month, channel, count(*) AS n, 0 AS a, 0 AS f FROM registrations GROUP BY 1, 2
        UNION ALL SELECT substr(day, 1, 6), channel, 0, count(DISTINCT site_domain), 0 FROM login_facts GROUP BY 1, 2
        UNION ALL SELECT substr(day, 1, 6), channel, 0, 0, count(DISTINCT site_domain) FROM error_facts GROUP BY 1, 2
      ) GROUP BY 1, 2
    )
    WINDOW m AS (PARTITION BY month)
    """
)

_WHOLE_MILLIS = "CASE WHEN regexp_full_match(timestamp, '[+-]?[0-9]+') THEN CAST(timestamp AS BIGINT) END"

EDITOR_SESSIONS_SQL = _with(
    f"""
    SELECT user_name, site_domain, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp(max(ms) * 1000) AS session_end,
           count(*) FILTER (kind = 'login') AS logins, count(*) FILTER (kind = 'newAction') AS actions,
           count(*) FILTER (kind = 'overtime') AS timeouts
    FROM (
      SELECT *, sum(starts) OVER (PARTITION BY user_name, site_domain ORDER BY ms) AS session
      FROM (
        SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY user_name, site_domain ORDER BY ms) <= 1800000 THEN 0 ELSE 1 END AS starts
        FROM (SELECT kind, user_name, site_domain, {_WHOLE_MILLIS} AS ms FROM common)
        WHERE ms IS NOT NULL AND user_name <> '' AND site_domain NOT IN ('', 'null')
      )
    )
    GROUP BY user_name, site_domain, session
    """
)

LOGIN_CITY_JUMPS_SQL = _with(
    f"""
    SELECT user_name, make_timestamp(from_ms * 1000) AS from_time, from_city, make_timestamp(ms * 1000) AS to_time, city AS to_city,
           ms - from_ms AS gap_ms
    FROM (
      SELECT *, lag(ms) OVER u AS from_ms, lag(city) OVER u AS from_city
      FROM (SELECT DISTINCT user_name, city, {_WHOLE_MILLIS} AS ms FROM logins)
      WHERE ms IS NOT NULL AND user_name <> '' AND city NOT IN ('', '未知')
      WINDOW u AS (PARTITION BY user_name ORDER BY ms, city)
    )
    WHERE city <> from_city AND ms - from_ms <= 3600000
    """
)

ACTIONS_BEFORE_TIMEOUTS_SQL = _with(
    f"""
    SELECT coalesce(a.method_name, t.method_name) AS method_name, coalesce(a.n, 0) AS actions, coalesce(t.n, 0) AS timeouts,
           coalesce(t.sites, 0) AS sites, coalesce(t.n, 0) / a.n AS timeouts_per_action
    FROM (SELECT method_name, count(*) AS n FROM action_facts GROUP BY 1) a
    FULL JOIN (
      SELECT method_name, count(*) AS n, count(DISTINCT site_domain) AS sites
      FROM (
        SELECT e.site_domain, CASE WHEN e.ms - c.ms <= 1800000 THEN c.method_name END AS method_name
        FROM (SELECT site_domain, {_WHOLE_MILLIS} AS ms FROM error_facts) e
        ASOF LEFT JOIN (
          SELECT site_domain, {_WHOLE_MILLIS} AS ms, min(method_name) AS method_name FROM action_facts GROUP BY 1, 2
        ) c ON e.site_domain = c.site_domain AND e.ms >= c.ms
      ) GROUP BY 1
    ) t ON a.method_name = t.method_name
    """
)

REPORT_RESOURCE_SHARES_SQL = r"""
WITH docs AS (
  SELECT payload, month,
         json_valid(payload) AND json_type(payload) = 'OBJECT' AS is_object,
         trim(json_extract_string(payload, '$.unitCount')) AS u,
         trim(json_extract_string(payload, '$.contentGroupCount')) AS g,
         trim(json_extract_string(payload, '$.contentCount')) AS c,
         trim(json_extract_string(payload, '$.appGroupCount')) AS a,
         trim(json_extract_string(payload, '$.sitetmplCount')) AS t
  FROM resource_snapshots
  WHERE json_valid(payload)
),
counts AS (
  SELECT payload, month, CAST(u AS BIGINT) AS u, CAST(g AS BIGINT) AS g, CAST(c AS BIGINT) AS c, CAST(a AS BIGINT) AS a,
         CAST(t AS BIGINT) AS t
  FROM docs
  WHERE is_object AND regexp_full_match(u, '[+-]?[0-9]+') AND regexp_full_match(g, '[+-]?[0-9]+')
        AND regexp_full_match(c, '[+-]?[0-9]+') AND regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(t, '[+-]?[0-9]+')
)
SELECT payload AS operation_info, u AS unitcountnum, g AS contentgroupcountnum, c AS contentcountnum, a AS appgroupcountnum,
       t AS sitetmplcountnum,
       u / nullif(u + g + c + a + t, 0) AS unitcountrate, g / nullif(u + g + c + a + t, 0) AS contentgroupcountrate,
       c / nullif(u + g + c + a + t, 0) AS contentcountrate, a / nullif(u + g + c + a + t, 0) AS appgroupcountrate,
       t / nullif(u + g + c + a + t, 0) AS sitetmplcountrate, month
FROM counts
"""

PARSE_IP_RANGES_SQL = r"""
SELECT CAST(string_split(line, '|')[2] AS BIGINT) AS start_value, CAST(string_split(line, '|')[3] AS BIGINT) AS end_value,
       string_split(line, '|')[5] AS city
FROM ip_ranges
"""

# Row counts of every warehouse table partition after a full backfill.
_WAREHOUSE_COUNTS = """
warehouse_counts AS (
  SELECT 'ingest_logins' AS table_name, day AS partition_value, count(*) AS row_count FROM logins GROUP BY day
  UNION ALL SELECT 'ingest_actions', day, count(*) FROM action_facts GROUP BY day
  UNION ALL SELECT 'ingest_timeouts', day, count(*) FROM error_facts GROUP BY day
  UNION ALL SELECT 'refresh_channels', '', count(*) FROM product_lines HAVING count(*) > 0
  UNION ALL SELECT 'build_login_facts', day, count(*) FROM logins GROUP BY day
  UNION ALL SELECT 'build_action_facts', day, count(*) FROM action_facts GROUP BY day
  UNION ALL SELECT 'build_error_facts', day, count(*) FROM error_facts GROUP BY day
  UNION ALL SELECT 'build_page_deletions', day, count(*) FROM deletions GROUP BY day
  UNION ALL SELECT 'register_new_sites', day, count(*) FROM registrations GROUP BY day
  UNION ALL SELECT 'build_site_list', day, count(*) FROM site_list GROUP BY day
  UNION ALL SELECT 'count_new_sites', day, count(*) FROM new_counts GROUP BY day
  UNION ALL SELECT 'count_active_sites', day, count(*) FROM active GROUP BY day
  UNION ALL SELECT 'compute_fault_rates', day, count(*) FROM fault_rates GROUP BY day
  UNION ALL SELECT 'report_new_sites_by_city', r.day, count(*)
    FROM (SELECT DISTINCT day, channel, city FROM registrations) r LEFT JOIN channels c ON r.channel = c.channel GROUP BY r.day
  UNION ALL SELECT 'report_site_errors', e.day, count(*) FROM error_facts e LEFT JOIN channels c ON e.channel = c.channel GROUP BY e.day
  UNION ALL SELECT 'report_page_deletions', d.day, count(*) FROM deletions d LEFT JOIN channels c ON d.channel = c.channel GROUP BY d.day
  UNION ALL SELECT 'report_daily_activity', day, count(*) FROM daily_activity GROUP BY day
  UNION ALL SELECT 'report_daily_fault_rate', day, count(*) FROM daily_fault_rate GROUP BY day
  UNION ALL SELECT 'report_daily_site_total', day, count(*) FROM daily_site_total GROUP BY day
  UNION ALL SELECT 'report_site_list', s.day, count(*) FROM site_list s LEFT JOIN channels c ON s.channel = c.channel GROUP BY s.day
  UNION ALL SELECT 'report_monthly_site_total', month, count(*) FROM monthly_site_total GROUP BY month
  UNION ALL SELECT 'report_monthly_activity', month, count(*) FROM monthly_activity GROUP BY month
  UNION ALL SELECT 'report_monthly_fault_rate', month, count(*) FROM monthly_fault_rate GROUP BY month
  UNION ALL SELECT 'report_resource_shares', month, count(*) FROM resource_shares GROUP BY month
)
"""

_RESOURCE_SHARES_CTE = "resource_shares AS (" + REPORT_RESOURCE_SHARES_SQL.strip().replace("WITH docs AS", "SELECT * FROM (WITH docs AS", 1) + ")),"


def with_warehouse_counts(select: str) -> str:
    """``select`` with ``warehouse_counts(table_name, partition_value, row_count)`` in scope."""
    return _with("WITH " + _RESOURCE_SHARES_CTE + _WAREHOUSE_COUNTS.strip() + "\n" + select.strip())


DAILY_TABLE_VALUES = ", ".join(
    f"('{t}')"
    for t in [
        "ingest_logins", "ingest_actions", "ingest_timeouts", "build_login_facts", "build_action_facts", "build_error_facts",
        "build_page_deletions", "register_new_sites", "build_site_list", "count_new_sites", "count_active_sites",
        "compute_fault_rates", "report_new_sites_by_city", "report_site_errors", "report_page_deletions",
        "report_daily_activity", "report_daily_fault_rate", "report_daily_site_total", "report_site_list",
    ]
)
MONTHLY_TABLE_VALUES = "('report_monthly_site_total'), ('report_monthly_activity'), ('report_monthly_fault_rate'), ('report_resource_shares')"

BACKFILL_WAREHOUSE_SQL = with_warehouse_counts("SELECT table_name, partition_value, row_count FROM warehouse_counts")

EXPORT_DAILY_REPORTS_SQL = with_warehouse_counts(
    """
SELECT table_name AS target, partition_value AS day, row_count FROM warehouse_counts
WHERE table_name IN ('report_new_sites_by_city', 'report_site_errors', 'report_page_deletions', 'report_daily_activity',
                     'report_daily_fault_rate', 'report_daily_site_total', 'report_site_list')
"""
)

EXPORT_MONTHLY_REPORTS_SQL = with_warehouse_counts(
    """
SELECT table_name AS target, partition_value AS month, row_count FROM warehouse_counts
WHERE table_name IN ('report_monthly_site_total', 'report_monthly_activity', 'report_monthly_fault_rate', 'report_resource_shares')
"""
)

ORACLE_SQL = {
    "build_login_facts": BUILD_LOGIN_FACTS_SQL,
    "build_action_facts": BUILD_ACTION_FACTS_SQL,
    "build_error_facts": BUILD_ERROR_FACTS_SQL,
    "build_page_deletions": BUILD_PAGE_DELETIONS_SQL,
    "reject_summary": REJECT_SUMMARY_SQL,
    "count_active_sites": COUNT_ACTIVE_SITES_SQL,
    "compute_fault_rates": COMPUTE_FAULT_RATES_SQL,
    "report_daily_fault_rate": REPORT_DAILY_FAULT_RATE_SQL,
    "report_daily_activity": REPORT_DAILY_ACTIVITY_SQL,
    "register_new_sites": REGISTER_NEW_SITES_SQL,
    "count_new_sites": COUNT_NEW_SITES_SQL,
    "geolocate_ips": GEOLOCATE_IPS_SQL,
    "unknown_city_rate": UNKNOWN_CITY_RATE_SQL,
    "method_usage_daily": METHOD_USAGE_DAILY_SQL,
    "user_site_counts": USER_SITE_COUNTS_SQL,
    "top_sites_by_actions": TOP_SITES_BY_ACTIONS_SQL,
    "duplicate_line_counts": DUPLICATE_LINE_COUNTS_SQL,
    "load_time_marks_daily": LOAD_TIME_MARKS_DAILY_SQL,
    "report_new_sites_by_city": REPORT_NEW_SITES_BY_CITY_SQL,
    "report_site_errors": REPORT_SITE_ERRORS_SQL,
    "report_page_deletions": REPORT_PAGE_DELETIONS_SQL,
    "build_site_list": BUILD_SITE_LIST_SQL,
    "report_site_list": REPORT_SITE_LIST_SQL,
    "report_daily_site_total": REPORT_DAILY_SITE_TOTAL_SQL,
    "report_monthly_site_total": REPORT_MONTHLY_SITE_TOTAL_SQL,
    "report_monthly_activity": REPORT_MONTHLY_ACTIVITY_SQL,
    "report_monthly_fault_rate": REPORT_MONTHLY_FAULT_RATE_SQL,
    "first_login_per_site": FIRST_LOGIN_PER_SITE_SQL,
    "latest_login_per_site": LATEST_LOGIN_PER_SITE_SQL,
    "site_first_last_seen": SITE_FIRST_LAST_SEEN_SQL,
    "page_deletions_by_site": PAGE_DELETIONS_BY_SITE_SQL,
    "browser_mix_daily": BROWSER_MIX_DAILY_SQL,
    "hourly_activity": HOURLY_ACTIVITY_SQL,
    "late_line_report": LATE_LINE_REPORT_SQL,
    "logins_by_city_daily": LOGINS_BY_CITY_DAILY_SQL,
    "unnamed_channels": UNNAMED_CHANNELS_SQL,
    "duplicate_registrations": DUPLICATE_REGISTRATIONS_SQL,
    "parse_user_agents": PARSE_USER_AGENTS_SQL,
    "refresh_channels": REFRESH_CHANNELS_SQL,
    "scan_log_files": SCAN_LOG_FILES_SQL,
    "site_activity_profile": SITE_ACTIVITY_PROFILE_SQL,
    "site_growth_monthly": SITE_GROWTH_MONTHLY_SQL,
    "channel_daily_dashboard": CHANNEL_DAILY_DASHBOARD_SQL,
    "monthly_channel_dashboard": MONTHLY_CHANNEL_DASHBOARD_SQL,
    "fault_rate_anomalies": FAULT_RATE_ANOMALIES_SQL,
    "site_login_streaks": SITE_LOGIN_STREAKS_SQL,
    "inactive_sites": INACTIVE_SITES_SQL,
    "new_site_retention": NEW_SITE_RETENTION_SQL,
    "merge_site_lists": MERGE_SITE_LISTS_SQL,
    "timeout_load_durations": TIMEOUT_LOAD_DURATIONS_SQL,
    "login_methods_daily": LOGIN_METHODS_DAILY_SQL,
    "site_health_daily": SITE_HEALTH_DAILY_SQL,
    "channel_mix_monthly": CHANNEL_MIX_MONTHLY_SQL,
    "editor_sessions": EDITOR_SESSIONS_SQL,
    "login_city_jumps": LOGIN_CITY_JUMPS_SQL,
    "actions_before_timeouts": ACTIONS_BEFORE_TIMEOUTS_SQL,
    "report_resource_shares": REPORT_RESOURCE_SHARES_SQL,
    "parse_ip_ranges": PARSE_IP_RANGES_SQL,
    "backfill_warehouse": BACKFILL_WAREHOUSE_SQL,
    "export_daily_reports": EXPORT_DAILY_REPORTS_SQL,
    "export_monthly_reports": EXPORT_MONTHLY_REPORTS_SQL,
}
