"""DuckDB reference queries for testing the engagement reports, including exact baselines for approximate metrics."""

from watchloom.features.sql import PAIRS_WITH_FACTS
from watchloom.sources.sql import (
    ACTIVITY_COUNTS,
    DATED_SHARDS,
    INTERACTIONS,
    MEAN_FRACTION,
    PARSED_EVENTS,
    WATCHES,
)

_HAS_USER_AND_TIMESTAMP = "user_id IS NOT NULL AND event_ts IS NOT NULL"

ENGAGEMENT_BY_SEGMENT = f"WITH pairs AS {PAIRS_WITH_FACTS}" + " UNION ALL ".join(
    f"""
    SELECT '{level}' AS segment_level, {country}::TEXT AS country, {region}::TEXT AS region,
        {operating_system}::TEXT AS operating_system, count(*) AS pairs, count(DISTINCT user_id) AS users,
        avg(liked::INT) AS like_rate, avg(shared::INT) AS share_rate, avg(mean_percentage_watched) AS watch_rate
    FROM pairs GROUP BY ALL HAVING count(*) > 0
    """
    for level, country, region, operating_system in (
        ("all", "NULL", "NULL", "NULL"),
        ("country", "geo.country", "NULL", "NULL"),
        ("region", "geo.country", "geo.region", "NULL"),
        ("system", "NULL", "NULL", "device.operating_system"),
    )
)

USER_REGION_HISTORY = f"""
    WITH updates AS (
        SELECT user_id, last_updated_date AS day, geo.region FROM {DATED_SHARDS} WHERE last_updated_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, last_updated_date ORDER BY shard_date DESC) = 1
    ),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day)
            - row_number() OVER (PARTITION BY user_id, region ORDER BY day) AS run
        FROM updates
    )
    SELECT user_id, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY user_id ORDER BY min(day)) AS valid_to,
        region, count(*) AS updates
    FROM runs GROUP BY user_id, region, run
"""

DAILY_REGION_ENGAGEMENT = f"""
    SELECT event_date, region, {ACTIVITY_COUNTS}, count(DISTINCT e.user_id) FILTER (is_watch) AS viewers,
        {MEAN_FRACTION} AS mean_fraction
    FROM {INTERACTIONS} e ASOF LEFT JOIN ({USER_REGION_HISTORY}) h ON e.user_id = h.user_id AND event_date >= valid_from
    WHERE event_ts IS NOT NULL GROUP BY ALL
"""

DAILY_ENGAGEMENT_FUNNEL = f"""
    SELECT event_date, count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) FILTER (is_new) AS new_users,
        count(DISTINCT user_id) FILTER (is_watch) AS watching_users,
        count(DISTINCT user_id) FILTER (is_watch AND liked) AS liking_users,
        count(DISTINCT user_id) FILTER (is_watch AND liked AND shared) AS sharing_users
    FROM (
        SELECT *, event_date = min(event_date) OVER (PARTITION BY user_id) AS is_new,
            bool_or(is_like AND video_id IS NOT NULL) OVER visit AS liked, bool_or(is_share) OVER visit AS shared
        FROM {PARSED_EVENTS} WHERE {_HAS_USER_AND_TIMESTAMP} WINDOW visit AS (PARTITION BY user_id, event_date, video_id)
    )
    GROUP BY ALL
"""

RETENTION_COHORTS = f"""
    WITH visits AS (
        SELECT DISTINCT user_id, date_trunc('week', event_ts)::DATE AS week FROM {WATCHES} WHERE {_HAS_USER_AND_TIMESTAMP}
    ),
    cohorts AS (
        SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
        FROM visits GROUP BY user_id
    )
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_users, count(*) AS retained_users,
        count(*) / max(cohort_users) AS retention
    FROM visits JOIN cohorts USING (user_id) GROUP BY ALL
"""

WATCH_SESSIONS = f"""
    WITH marked AS (
        SELECT *,
            event_ts >= lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE AS resumes
        FROM {INTERACTIONS} WHERE {_HAS_USER_AND_TIMESTAMP}
    )
    SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, {ACTIVITY_COUNTS},
        count(DISTINCT video_id) FILTER (is_watch) AS videos, {MEAN_FRACTION} AS mean_fraction
    FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY user_id ORDER BY event_ts) AS session FROM marked)
    GROUP BY user_id, session
"""

EXACT_VIDEO_AUDIENCES = f"""
    SELECT video_id, count(DISTINCT user_id) AS viewers, list(percentage ORDER BY percentage) AS percentages
    FROM {WATCHES} WHERE video_id IS NOT NULL GROUP BY ALL
"""

EXACT_DAILY_USERS = f"SELECT event_date, list(DISTINCT user_id) FROM {PARSED_EVENTS} WHERE {_HAS_USER_AND_TIMESTAMP} GROUP BY ALL"

EXACT_ID_COUNTS = f"""
    SELECT 'video', video_id, count(*) FROM {PARSED_EVENTS} GROUP BY ALL
    UNION ALL SELECT 'user', user_id, count(*) FROM {PARSED_EVENTS} GROUP BY ALL
"""
