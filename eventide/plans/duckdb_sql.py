"""DuckDB statements that state report results independently of the Spark plans.

They run over the snapshot tables registered as views under their own names
(``archive_lines``, ``raw_events``, ``ingest_log``, ``push_details``) and use DuckDB's
own JSON functions, so they share no parsing code with the engine. The tests compare
each report with its statement.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2025-03-14 12:00:00+00'"
WINDOW_START = "TIMESTAMPTZ '2025-03-13 12:00:00+00'"
DAY_START = "TIMESTAMPTZ '2025-03-13 16:00:00+00'"


def _lenient(doc: str, path: str) -> str:
    value = f"json_extract_string({doc}, '{path}')"
    return (
        f"(CASE json_type({doc}, '{path}') "
        f"WHEN 'BOOLEAN' THEN CASE WHEN {value} = 'true' THEN 1 ELSE 0 END "
        f"WHEN 'UBIGINT' THEN TRY_CAST({value} AS BIGINT) "
        f"WHEN 'BIGINT' THEN TRY_CAST({value} AS BIGINT) "
        f"WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST({value} AS DOUBLE)) AS BIGINT) "
        f"WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim({value}), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({value}) AS BIGINT) END END)"
    )


def _text(doc: str, path: str) -> str:
    return f"replace(json_extract_string({doc}, '{path}'), chr(0), '')"


def _string_only(doc: str, path: str) -> str:
    return f"(CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN {_text(doc, path)} END)"


def _whole_seconds(later: str, earlier: str) -> str:
    return f"CAST(trunc((epoch_us({later}) - epoch_us({earlier})) / 1000000.0) AS BIGINT)"


def _utc_hour(ts: str) -> str:
    return f"timezone('UTC', date_trunc('hour', timezone('UTC', {ts})))"


def _utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


_FILE_HOUR = (
    "make_timestamptz("
    "CAST(regexp_extract(archive_file, '^(\\d{4})-', 1) AS BIGINT), "
    "CAST(regexp_extract(archive_file, '^\\d{4}-(\\d{2})-', 1) AS BIGINT), "
    "CAST(regexp_extract(archive_file, '^\\d{4}-\\d{2}-(\\d{2})-', 1) AS BIGINT), "
    "CAST(regexp_extract(archive_file, '-(\\d{1,2})\\.json\\.gz$', 1) AS BIGINT), 0, 0.0, 'UTC')"
)

_ISO = "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})'"

#: Landing lines with their verdict, the loaded raw documents (R) and the facts (E).
EVENT_TABLES = f"""
WITH scan AS (
    SELECT DISTINCT ON (archive_file, line_no) archive_file, line_no, line, landed_at,
           {_FILE_HOUR} AS archive_hour
    FROM archive_lines
    WHERE regexp_matches(line, '[^ \\t\\r\\n]')
),
valid_text AS (
    SELECT *, CASE WHEN json_valid(line) THEN line END AS jline FROM scan
),
checked AS (
    SELECT *, coalesce(json_type(jline) = 'OBJECT', false) AS json_ok FROM valid_text
),
fielded AS (
    SELECT *,
        CASE WHEN json_ok THEN
            CASE json_type(jline, '$.id')
                WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(jline, '$.id'), '[0-9]+')
                                         THEN TRY_CAST(json_extract_string(jline, '$.id') AS BIGINT) END
                WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(jline, '$.id') AS BIGINT)
                WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(jline, '$.id') AS BIGINT)
            END
        END AS event_id,
        CASE WHEN json_ok AND json_type(jline, '$.created_at') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(jline, '$.created_at'), {_ISO})
             THEN TRY_CAST(json_extract_string(jline, '$.created_at') AS TIMESTAMPTZ) END AS created_at
    FROM checked
),
validated AS (
    SELECT *,
        CASE WHEN NOT json_ok THEN 'bad_json'
             WHEN event_id IS NULL THEN 'bad_id'
             WHEN created_at IS NULL THEN 'bad_created_at' END AS reject_reason
    FROM fielded
),
hours AS (
    SELECT archive_hour, bool_and(reject_reason IS NULL) AS hour_valid, count(*) AS line_count
    FROM validated GROUP BY archive_hour
),
firsts AS (
    SELECT v.* FROM validated v JOIN hours h USING (archive_hour)
    WHERE h.hour_valid AND v.reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY v.event_id ORDER BY v.archive_hour, v.line_no) = 1
),
new_raw AS (
    SELECT f.* FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM raw_events r WHERE r.id = f.event_id)
),
docs AS (
    SELECT id, archive_hour, type, created_at, raw_event AS doc FROM raw_events
    UNION ALL
    SELECT event_id, archive_hour, {_string_only('jline', '$.type')}, created_at, jline FROM new_raw
),
facts AS (
    SELECT id,
        {_lenient('doc', '$.actor.id')} AS actor_id,
        {_text('doc', '$.actor.login')} AS actor_login,
        {_lenient('doc', '$.repo.id')} AS repo_id,
        {_text('doc', '$.repo.name')} AS repo_name,
        {_lenient('doc', '$.org.id')} AS org_id,
        {_text('doc', '$.org.login')} AS org_login,
        {_string_only('doc', '$.type')} AS type,
        created_at,
        {_text('doc', '$.payload.action')} AS action,
        CASE WHEN json_type(doc, '$.payload.commits[0].sha') = 'VARCHAR'
                  AND json_extract_string(doc, '$.payload.commits[0].sha') <> ''
             THEN {_text('doc', '$.payload.commits[0].sha')} END AS commit_id,
        {_lenient('doc', '$.payload.member.id')} AS member_id,
        {_text('doc', '$.payload.repository.language')} AS language
    FROM docs
),
common AS (
    SELECT id AS event_id, type,
        {_lenient('doc', '$.repo.id')} AS repo_id,
        {_text('doc', '$.repo.name')} AS repo_name,
        {_lenient('doc', '$.actor.id')} AS actor_id,
        {_text('doc', '$.actor.login')} AS actor_login,
        created_at, doc
    FROM docs
),
watch AS (
    SELECT *, {_text('doc', '$.payload.action')} AS action FROM common WHERE type = 'WatchEvent'
),
fork AS (
    SELECT *, {_lenient('doc', '$.payload.forkee.id')} AS forkee_id FROM common WHERE type = 'ForkEvent'
),
issues AS (
    SELECT *, {_text('doc', '$.payload.action')} AS action FROM common WHERE type = 'IssuesEvent'
),
pushes AS (
    SELECT *,
        coalesce(len(list_filter(
            CASE WHEN json_type(doc, '$.payload.commits') = 'ARRAY'
                 THEN json_extract(doc, '$.payload.commits[*]') END,
            lambda c: json_type(c) = 'OBJECT' AND json_type(c, '$.sha') = 'VARCHAR'
                 AND json_extract_string(c, '$.sha') <> '')), 0) AS commit_count
    FROM common WHERE type = 'PushEvent'
),
pulls AS (
    SELECT *,
        {_lenient('doc', '$.payload.pull_request.id')} AS pull_request_id,
        CASE WHEN json_type(doc, '$.payload.pull_request.merged') = 'BOOLEAN'
             THEN json_extract_string(doc, '$.payload.pull_request.merged') = 'true' END AS merged,
        TRY_CAST({_lenient('doc', '$.payload.pull_request.additions')} AS INTEGER) AS additions,
        TRY_CAST({_lenient('doc', '$.payload.pull_request.deletions')} AS INTEGER) AS deletions,
        TRY_CAST({_lenient('doc', '$.payload.pull_request.changed_files')} AS INTEGER) AS changed_files
    FROM common WHERE type = 'PullRequestEvent'
)
"""

FACT_TABLE = EVENT_TABLES + "SELECT * FROM facts"

LINE_VERDICTS = EVENT_TABLES + """
SELECT v.archive_file, v.line_no, v.archive_hour, v.event_id,
       CASE WHEN v.json_ok THEN v.created_at END AS created_at, v.reject_reason, h.hour_valid
FROM validated v JOIN hours h USING (archive_hour)
"""

NON_BLANK_LINES = EVENT_TABLES + "SELECT archive_file, line_no, archive_hour, landed_at, line FROM scan"

RAW_REPLAY_EARLIEST = EVENT_TABLES + """
SELECT id, type, created_at, archive_hour FROM docs
WHERE type IN ('PushEvent', 'PullRequestEvent')
ORDER BY created_at, id LIMIT 1000
"""

ACTIVITY_WITH_SUBTOTALS = EVENT_TABLES + f"""
SELECT day AS event_date, type, language, grouping(day) = 1 AS all_dates, grouping(type) = 1 AS all_types,
       grouping(language) = 1 AS all_languages, count(*) AS event_count,
       count(DISTINCT actor_id) AS developer_count, count(DISTINCT repo_id) AS repo_count
FROM (SELECT *, {_utc_date('created_at')} AS day FROM facts) GROUP BY CUBE (day, type, language)
"""

NAMES_OVER_TIME = EVENT_TABLES + """
, named AS (
    SELECT 'repo' AS entity_kind, repo_id AS entity_id, repo_name AS name, id, created_at FROM facts
    UNION ALL SELECT 'developer', actor_id, actor_login, id, created_at FROM facts
    UNION ALL SELECT 'org', org_id, org_login, id, created_at FROM facts
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity_kind, entity_id ORDER BY created_at, id)
            - row_number() OVER (PARTITION BY entity_kind, entity_id, name ORDER BY created_at, id) AS run
    FROM named WHERE entity_id IS NOT NULL AND name IS NOT NULL
),
runs AS (
    SELECT entity_kind, entity_id, (list(id ORDER BY created_at, id))[1] AS first_event_id, name,
           min(created_at) AS valid_from, count(*) AS event_count
    FROM numbered GROUP BY entity_kind, entity_id, name, run
)
SELECT *, lead(valid_from) OVER (PARTITION BY entity_kind, entity_id ORDER BY valid_from, first_event_id) AS valid_to
FROM runs
"""

LANGUAGES_FILLED = EVENT_TABLES + """
SELECT f.id, f.repo_id, coalesce(f.language, k.language) AS language,
       f.language IS NULL AND k.language IS NOT NULL AS was_filled
FROM facts f LEFT JOIN (
    SELECT DISTINCT ON (repo_id) repo_id, language FROM facts WHERE language IS NOT NULL
    ORDER BY repo_id, created_at DESC, id DESC
) k ON f.repo_id = k.repo_id
"""

RETURNING_DEVELOPERS = EVENT_TABLES + f"""
, active_days AS (SELECT DISTINCT actor_id, {_utc_date('created_at')} AS day FROM facts WHERE actor_id IS NOT NULL),
first_days AS (SELECT actor_id, min(day) AS cohort_date FROM active_days GROUP BY actor_id),
cohorts AS (SELECT cohort_date, count(*) AS cohort_size FROM first_days GROUP BY cohort_date)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_number, cohort_size, count(*) AS active_count,
       count(*) / cohort_size AS retention_rate
FROM active_days JOIN first_days USING (actor_id) JOIN cohorts USING (cohort_date) GROUP BY cohort_date, day, cohort_size
"""

TODAY_DEVELOPERS_AND_REPOS = EVENT_TABLES + f"""
SELECT count(DISTINCT actor_id) AS today_developer_count, count(DISTINCT repo_id) AS today_repo_count
FROM facts WHERE created_at >= {DAY_START}
"""

TODAY_EVENTS = EVENT_TABLES + f"""
SELECT count(*) AS today_event_count, min(created_at) AS first_event_at, max(created_at) AS latest_event_at
FROM facts WHERE created_at >= {DAY_START}
"""

MOST_ACTIVE_REPOS_24H = EVENT_TABLES + f"""
SELECT repo_id, repo_name, count(*) AS event_count, count(DISTINCT actor_id) AS active_developer_count,
       max(created_at) AS latest_event_at
FROM facts WHERE created_at >= {WINDOW_START} AND repo_id IS NOT NULL
GROUP BY repo_id, repo_name
ORDER BY event_count DESC, active_developer_count DESC, latest_event_at DESC, repo_id, repo_name NULLS LAST
LIMIT 100
"""

MOST_ACTIVE_DEVELOPERS_24H = EVENT_TABLES + f"""
SELECT actor_id, actor_login, count(*) AS event_count, count(DISTINCT repo_id) AS touched_repo_count,
       max(created_at) AS latest_event_at
FROM facts WHERE created_at >= {WINDOW_START} AND actor_id IS NOT NULL
GROUP BY actor_id, actor_login
ORDER BY event_count DESC, touched_repo_count DESC, latest_event_at DESC, actor_id, actor_login NULLS LAST
LIMIT 100
"""

MOST_STARRED_REPOS_24H = EVENT_TABLES + f"""
SELECT repo_id, repo_name, count(*) AS star_count, count(DISTINCT actor_id) AS starring_developer_count,
       max(created_at) AS latest_star_at
FROM facts
WHERE created_at >= {WINDOW_START} AND type = 'WatchEvent' AND action = 'started' AND repo_id IS NOT NULL
GROUP BY repo_id, repo_name
ORDER BY star_count DESC, latest_star_at DESC, repo_id, repo_name NULLS LAST
LIMIT 100
"""

STARRED_REPOS_FROM_DETAILS_24H = EVENT_TABLES + f"""
SELECT repo_id, repo_name, count(*) AS star_count, count(DISTINCT actor_id) AS starring_developer_count,
       max(created_at) AS latest_star_at
FROM watch WHERE created_at >= {WINDOW_START} AND action = 'started'
GROUP BY repo_id, repo_name
ORDER BY star_count DESC, latest_star_at DESC, repo_id NULLS LAST, repo_name NULLS LAST
LIMIT 100
"""

MOST_FORKED_REPOS_24H = EVENT_TABLES + f"""
SELECT repo_id, repo_name, count(*) AS fork_count, count(DISTINCT actor_id) AS forking_developer_count,
       max(created_at) AS latest_fork_at
FROM fork WHERE created_at >= {WINDOW_START}
GROUP BY repo_id, repo_name
ORDER BY fork_count DESC, latest_fork_at DESC, repo_id NULLS LAST, repo_name NULLS LAST
LIMIT 100
"""

LIVE_FEED = EVENT_TABLES + """
SELECT id, type, action, actor_id, actor_login, repo_id, repo_name, org_id, org_login, language, created_at
FROM facts ORDER BY created_at DESC, id DESC LIMIT 200
"""

EVENT_TYPES_24H = EVENT_TABLES + f"""
SELECT type, count(*) AS event_count, count(DISTINCT actor_id) AS developer_count,
       count(DISTINCT repo_id) AS repo_count
FROM facts WHERE created_at >= {WINDOW_START} GROUP BY type
"""

HOURLY_ACTIVITY_24H = EVENT_TABLES + f"""
SELECT {_utc_hour('created_at')} AS event_hour, count(*) AS event_count,
       count(DISTINCT actor_id) AS developer_count, count(DISTINCT repo_id) AS repo_count
FROM facts WHERE created_at >= {WINDOW_START} GROUP BY 1
"""

HOURLY_QUALITY = EVENT_TABLES + f"""
SELECT {_utc_hour('created_at')} AS event_hour, count(*) AS event_count, count(DISTINCT id) AS distinct_event_count,
       count(DISTINCT actor_id) AS developer_count, count(DISTINCT repo_id) AS repo_count,
       count(*) FILTER (WHERE actor_id IS NULL) AS missing_actor_id_count,
       count(*) FILTER (WHERE repo_id IS NULL) AS missing_repo_id_count,
       count(*) FILTER (WHERE type IS NULL) AS missing_type_count
FROM facts GROUP BY 1
"""

_NULL_FIELDS = [
    "actor_id",
    "actor_login",
    "repo_id",
    "repo_name",
    "org_id",
    "org_login",
    "action",
    "commit_id",
    "member_id",
    "language",
]

FIELD_NULL_RATES = EVENT_TABLES + "\n UNION ALL \n".join(
    f"""SELECT '{f}' AS field_name, count(*) FILTER (WHERE {f} IS NULL) AS null_count, count(*) AS total_count,
       CAST(CASE WHEN count(*) = 0 THEN 0
                 ELSE round(CAST(count(*) FILTER (WHERE {f} IS NULL) AS DECIMAL(20, 0)) / count(*), 4) END
            AS DECIMAL(5, 4)) AS null_rate
FROM facts"""
    for f in _NULL_FIELDS
)

RENAMED_REPOS = EVENT_TABLES + """
SELECT repo_id, count(DISTINCT repo_name) AS name_count,
       arg_min(repo_name, (created_at, id)) AS first_name, arg_max(repo_name, (created_at, id)) AS last_name
FROM facts WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL
GROUP BY repo_id HAVING count(DISTINCT repo_name) >= 2
"""

DAILY_LANGUAGES = EVENT_TABLES + f"""
SELECT {_utc_date('created_at')} AS event_date, language, count(*) AS event_count,
       count(DISTINCT repo_id) AS repo_count, count(DISTINCT actor_id) AS developer_count
FROM facts WHERE language IS NOT NULL GROUP BY 1, 2
"""

LANGUAGES_24H = EVENT_TABLES + f"""
SELECT language, count(*) AS event_count, count(DISTINCT repo_id) AS repo_count,
       count(DISTINCT actor_id) AS developer_count
FROM facts WHERE created_at >= {WINDOW_START} AND language IS NOT NULL GROUP BY language
"""

ORGANISATIONS_24H = EVENT_TABLES + f"""
SELECT org_id, org_login, count(*) AS event_count, count(DISTINCT repo_id) AS repo_count,
       count(DISTINCT actor_id) AS developer_count, max(created_at) AS latest_event_at
FROM facts WHERE created_at >= {WINDOW_START} AND org_id IS NOT NULL GROUP BY org_id, org_login
"""

DEVELOPER_TYPE_MIX = EVENT_TABLES + """
SELECT actor_id, count(*) AS event_count,
       count(*) FILTER (WHERE type = 'PushEvent') AS push_count,
       count(*) FILTER (WHERE type = 'WatchEvent') AS watch_count,
       count(*) FILTER (WHERE type = 'ForkEvent') AS fork_count,
       count(*) FILTER (WHERE type = 'IssuesEvent') AS issues_count,
       count(*) FILTER (WHERE type = 'PullRequestEvent') AS pull_request_count,
       count(*) FILTER (WHERE type IS NULL OR type NOT IN
           ('PushEvent', 'WatchEvent', 'ForkEvent', 'IssuesEvent', 'PullRequestEvent')) AS other_count,
       count(DISTINCT repo_id) AS repo_count
FROM facts WHERE actor_id IS NOT NULL GROUP BY actor_id
"""

DAILY_REPOSITORIES = EVENT_TABLES + f"""
SELECT {_utc_date('created_at')} AS event_date, repo_id, count(*) AS event_count,
       count(DISTINCT actor_id) AS developer_count,
       count(*) FILTER (WHERE type = 'PushEvent') AS push_count,
       count(*) FILTER (WHERE type = 'WatchEvent' AND action = 'started') AS star_count,
       count(*) FILTER (WHERE type = 'ForkEvent') AS fork_count
FROM facts WHERE repo_id IS NOT NULL GROUP BY 1, 2
"""

DAILY_DEVELOPERS = EVENT_TABLES + f"""
SELECT {_utc_date('created_at')} AS event_date, actor_id, count(*) AS event_count,
       count(DISTINCT repo_id) AS repo_count, count(DISTINCT type) AS type_count
FROM facts WHERE actor_id IS NOT NULL GROUP BY 1, 2
"""

PYTHON_ISSUE_AND_PR_REPOS_24H = EVENT_TABLES + f"""
SELECT repo_id, repo_name, count(*) AS event_count, count(DISTINCT actor_id) AS active_developer_count,
       max(created_at) AS latest_event_at
FROM facts
WHERE created_at >= {WINDOW_START} AND repo_id IS NOT NULL AND language = 'Python'
  AND type IN ('IssuesEvent', 'PullRequestEvent', 'CreateEvent')
GROUP BY repo_id, repo_name
ORDER BY event_count DESC, active_developer_count DESC, latest_event_at DESC, repo_id, repo_name NULLS LAST
LIMIT 100
"""

DAILY_STAR_GROWTH = EVENT_TABLES + f"""
SELECT repo_id, event_date, star_count,
       sum(star_count) OVER (PARTITION BY repo_id ORDER BY event_date) AS cumulative_star_count
FROM (
    SELECT repo_id, {_utc_date('created_at')} AS event_date, count(*) AS star_count
    FROM facts WHERE type = 'WatchEvent' AND action = 'started' AND repo_id IS NOT NULL GROUP BY 1, 2
)
"""

HOURS_NOT_YET_LOADED = f"""
WITH landed AS (
    SELECT DISTINCT {_FILE_HOUR} AS archive_hour FROM archive_lines
)
SELECT l.archive_hour, g.status AS prior_status
FROM landed l LEFT JOIN ingest_log g USING (archive_hour)
WHERE g.status IS NULL OR g.status <> 'success'
"""

LOAD_LOG_WITH_DURATION = """
SELECT archive_hour, archive_url, status, event_count, inserted_count, raw_inserted_count,
       started_at, finished_at, finished_at - started_at AS duration, error_message
FROM ingest_log
"""

FAILED_LOADS = """
SELECT archive_hour, archive_url, event_count, inserted_count, raw_inserted_count, error_message,
       started_at, finished_at
FROM ingest_log WHERE status = 'failed'
"""

LANDING_AND_LOAD_LAG = f"""
WITH files AS (
    SELECT archive_file, min(landed_at) AS landed_at FROM archive_lines GROUP BY archive_file
)
SELECT f.archive_file, {_FILE_HOUR} AS archive_hour, f.landed_at,
       {_whole_seconds('f.landed_at', _FILE_HOUR + ' + INTERVAL 1 HOUR')} AS landing_lag_seconds,
       {_whole_seconds('g.finished_at', 'f.landed_at')} AS load_lag_seconds
FROM files f LEFT JOIN ingest_log g ON g.archive_hour = {_FILE_HOUR} AND g.status = 'success'
"""

UNLOADABLE_HOURS = EVENT_TABLES + """
SELECT s.archive_hour, h.archive_hour IS NOT NULL AS has_file, g.status AS log_status
FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2025-03-01 00:00:00+00', TIMESTAMPTZ '2025-03-14 23:00:00+00',
                                    INTERVAL 1 HOUR)) AS archive_hour) s
LEFT JOIN hours h USING (archive_hour)
LEFT JOIN ingest_log g USING (archive_hour)
WHERE (g.status IS NULL OR g.status <> 'success') AND (h.archive_hour IS NULL OR NOT h.hour_valid)
"""

LATE_AND_EARLY_LINES = EVENT_TABLES + f"""
SELECT archive_hour, count(*) AS line_count,
       count(*) FILTER (WHERE created_at < archive_hour) AS late_count,
       count(*) FILTER (WHERE created_at >= archive_hour + INTERVAL 1 HOUR) AS early_count,
       max(CASE WHEN created_at < archive_hour THEN {_whole_seconds('archive_hour', 'created_at')} END) AS max_late_seconds
FROM validated WHERE reject_reason IS NULL GROUP BY archive_hour
HAVING count(*) FILTER (WHERE created_at < archive_hour) > 0
    OR count(*) FILTER (WHERE created_at >= archive_hour + INTERVAL 1 HOUR) > 0
"""

def _utc_wall_clock(statement: str, columns: tuple[str, ...]) -> str:
    """The statement with its instant columns as UTC wall-clock ``TIMESTAMP`` values,
    the form Spark returns timestamps in."""
    if not columns:
        return statement
    replaced = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM ({statement})"


_INSTANT_COLUMNS: dict[str, tuple[str, ...]] = {
    "archive_scan": ("archive_hour", "landed_at"),
    "developer_sessions": ("session_start", "session_end"),
    "trailing_24h_history": ("window_end",),
    "line_validation": ("archive_hour", "created_at"),
    "fact_sink_first_write": ("created_at",),
    "raw_replay_scan": ("created_at", "archive_hour"),
    "incremental_skip": ("archive_hour",),
    "today_event_summary": ("first_event_at", "latest_event_at"),
    "top_active_repos_24h": ("latest_event_at",),
    "top_active_developers_24h": ("latest_event_at",),
    "top_starred_repos_24h": ("latest_star_at",),
    "starred_repos_detail_24h": ("latest_star_at",),
    "forked_repos_24h": ("latest_fork_at",),
    "latest_events": ("created_at",),
    "event_hourly_trend_24h": ("event_hour",),
    "event_hourly_quality": ("event_hour",),
    "org_activity_24h": ("latest_event_at",),
    "filtered_top_repos": ("latest_event_at",),
    "push_active_repos_24h": ("latest_push_at",),
    "ingest_hourly_status": ("archive_hour", "started_at", "finished_at"),
    "failed_ingest_hours": ("archive_hour", "started_at", "finished_at"),
    "ingest_lag_monitor": ("archive_hour", "landed_at"),
    "missing_hour_report": ("archive_hour",),
    "late_event_report": ("archive_hour",),
    "name_history": ("valid_from", "valid_to"),
}

PULL_REQUEST_CHANGE_VOLUME = EVENT_TABLES + """
SELECT repo_id, count(DISTINCT pull_request_id) AS pull_request_count, count(*) AS event_count,
       count(*) FILTER (WHERE merged) AS merged_event_count,
       coalesce(sum(additions), 0) AS additions_sum, coalesce(sum(deletions), 0) AS deletions_sum,
       coalesce(sum(changed_files), 0) AS changed_files_sum
FROM pulls WHERE repo_id IS NOT NULL GROUP BY repo_id
"""

DAILY_ISSUE_ACTIONS = EVENT_TABLES + f"""
SELECT {_utc_date('created_at')} AS event_date, count(*) AS event_count,
       count(*) FILTER (WHERE action = 'opened') AS opened_count,
       count(*) FILTER (WHERE action = 'closed') AS closed_count,
       count(*) FILTER (WHERE action = 'reopened') AS reopened_count,
       count(DISTINCT repo_id) AS repo_count
FROM issues GROUP BY 1
"""

TOP_COMMITTERS_24H = EVENT_TABLES + f"""
SELECT actor_id, actor_login, count(*) AS push_event_count, sum(commit_count) AS commit_count,
       count(DISTINCT repo_id) AS repo_count
FROM pushes WHERE created_at >= {WINDOW_START} AND actor_id IS NOT NULL
GROUP BY actor_id, actor_login
ORDER BY commit_count DESC, push_event_count DESC, actor_id, actor_login NULLS LAST
LIMIT 100
"""

PUSHED_COMMITS_BY_REPO_24H = EVENT_TABLES + f"""
, upserted AS (
    SELECT event_id, repo_id, repo_name, actor_id, created_at, commit_count FROM pushes
    UNION ALL
    SELECT event_id, repo_id, repo_name, actor_id, created_at, commit_count FROM push_details d
    WHERE NOT EXISTS (SELECT 1 FROM pushes p WHERE p.event_id = d.event_id)
)
SELECT repo_id, repo_name, count(*) AS push_event_count, coalesce(sum(commit_count), 0) AS commit_count,
       count(DISTINCT actor_id) AS developer_count, max(created_at) AS latest_push_at
FROM upserted WHERE created_at >= {WINDOW_START}
GROUP BY repo_id, repo_name
ORDER BY commit_count DESC, push_event_count DESC, latest_push_at DESC, repo_id NULLS LAST, repo_name NULLS LAST
LIMIT 100
"""

SESSIONS_OF_DEVELOPERS = EVENT_TABLES + """
, paused AS (
    SELECT actor_id, repo_id, created_at,
           created_at - lag(created_at) OVER (PARTITION BY actor_id ORDER BY created_at) > INTERVAL 30 MINUTES AS fresh
    FROM facts WHERE actor_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY actor_id ORDER BY created_at) AS session FROM paused
)
SELECT actor_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS event_count,
       count(DISTINCT repo_id) AS repo_count
FROM numbered GROUP BY actor_id, session
"""

FIGURES_OF_TRAILING_DAYS = EVENT_TABLES + f"""
, hourly AS (SELECT DISTINCT {_utc_hour('created_at')} AS hour FROM facts),
ends AS (SELECT DISTINCT hour + to_hours(CAST(k AS INTEGER)) AS window_end FROM hourly, range(1, 25) t(k))
SELECT window_end, count(*) AS event_count, count(DISTINCT actor_id) AS developer_count, count(DISTINCT repo_id) AS repo_count
FROM ends JOIN facts ON created_at < window_end AND created_at >= window_end - INTERVAL 24 HOURS
GROUP BY window_end
"""

COMPLETENESS_OF_DAYS = EVENT_TABLES + f"""
, arrivals AS (
    SELECT created_at, ingested_at AS arrived_at FROM raw_events
    UNION ALL SELECT created_at, landed_at FROM new_raw
),
arrived AS (
    SELECT {_utc_date('created_at')} AS event_date, {_utc_date('arrived_at')} AS arrival_date, count(*) AS arrived_count
    FROM arrivals GROUP BY 1, 2
)
SELECT a.event_date, a.arrival_date, a.arrived_count,
       sum(b.arrived_count) FILTER (WHERE b.arrival_date <= a.arrival_date) AS known_count,
       sum(b.arrived_count) FILTER (WHERE b.arrival_date <= a.arrival_date) / sum(b.arrived_count) AS known_share
FROM arrived a JOIN arrived b USING (event_date)
GROUP BY ALL
"""

#: Report name -> statement, as written above.
STATEMENTS: dict[str, str] = {
    "archive_scan": NON_BLANK_LINES,
    "line_validation": LINE_VERDICTS,
    "fact_sink_first_write": FACT_TABLE,
    "raw_replay_scan": RAW_REPLAY_EARLIEST,
    "incremental_skip": HOURS_NOT_YET_LOADED,
    "today_actor_repo_summary": TODAY_DEVELOPERS_AND_REPOS,
    "today_event_summary": TODAY_EVENTS,
    "top_active_repos_24h": MOST_ACTIVE_REPOS_24H,
    "top_active_developers_24h": MOST_ACTIVE_DEVELOPERS_24H,
    "top_starred_repos_24h": MOST_STARRED_REPOS_24H,
    "starred_repos_detail_24h": STARRED_REPOS_FROM_DETAILS_24H,
    "forked_repos_24h": MOST_FORKED_REPOS_24H,
    "latest_events": LIVE_FEED,
    "event_type_distribution_24h": EVENT_TYPES_24H,
    "event_hourly_trend_24h": HOURLY_ACTIVITY_24H,
    "event_hourly_quality": HOURLY_QUALITY,
    "event_field_null_rate": FIELD_NULL_RATES,
    "repo_rename_report": RENAMED_REPOS,
    "language_event_trend": DAILY_LANGUAGES,
    "top_languages_24h": LANGUAGES_24H,
    "org_activity_24h": ORGANISATIONS_24H,
    "developer_event_mix": DEVELOPER_TYPE_MIX,
    "daily_repo_activity": DAILY_REPOSITORIES,
    "daily_developer_activity": DAILY_DEVELOPERS,
    "filtered_top_repos": PYTHON_ISSUE_AND_PR_REPOS_24H,
    "repo_star_growth_daily": DAILY_STAR_GROWTH,
    "ingest_hourly_status": LOAD_LOG_WITH_DURATION,
    "failed_ingest_hours": FAILED_LOADS,
    "ingest_lag_monitor": LANDING_AND_LOAD_LAG,
    "missing_hour_report": UNLOADABLE_HOURS,
    "late_event_report": LATE_AND_EARLY_LINES,
    "pr_change_volume_by_repo": PULL_REQUEST_CHANGE_VOLUME,
    "issue_open_close_trend": DAILY_ISSUE_ACTIONS,
    "top_committers_24h": TOP_COMMITTERS_24H,
    "push_active_repos_24h": PUSHED_COMMITS_BY_REPO_24H,
    "activity_cube": ACTIVITY_WITH_SUBTOTALS,
    "name_history": NAMES_OVER_TIME,
    "repo_language_fill": LANGUAGES_FILLED,
    "developer_retention": RETURNING_DEVELOPERS,
    "developer_sessions": SESSIONS_OF_DEVELOPERS,
    "trailing_24h_history": FIGURES_OF_TRAILING_DAYS,
    "daily_figures_completeness": COMPLETENESS_OF_DAYS,
}

#: Report name -> statement with instants as UTC wall-clock timestamps.
ORACLES: dict[str, str] = {
    name: _utc_wall_clock(sql, _INSTANT_COLUMNS.get(name, ())) for name, sql in STATEMENTS.items()
}
