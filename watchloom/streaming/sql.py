"""DuckDB reference queries used in tests to verify the final output of the streaming jobs."""

from watchloom.embeddings.sql import BACKLOG_SEGMENTS
from watchloom.features.sql import ALL_EVENT_COUNTS, RELATION_INIT, USER_FACTS_INIT
from watchloom.sources.sql import (
    ACTIVITY_COUNTS,
    INDEXABLE_EMBEDDINGS,
    INTERACTIONS,
    MEAN_FRACTION,
    WATCHES,
)

_ON_TIME_INTERACTIONS = f"(FROM {INTERACTIONS} WHERE video_id IS NOT NULL AND received_at <= event_ts + INTERVAL 1 HOUR)"

STREAM_RELATION_UPSERT = RELATION_INIT
STREAM_EVENT_COUNTS = ALL_EVENT_COUNTS
STREAM_USER_FACTS = USER_FACTS_INIT
STREAM_EMBED_OBJECTS = f"SELECT * EXCLUDE (turn) FROM {BACKLOG_SEGMENTS}"

STREAM_VIDEO_INDEX = f"""
    SELECT uri, start_sec, embedded_at, post_id, canister_id, len(embedding)::INT AS vector_length
    FROM {INDEXABLE_EMBEDDINGS}
    QUALIFY row_number() OVER (
        PARTITION BY uri, start_sec ORDER BY embedded_at, post_id NULLS FIRST, canister_id NULLS FIRST
    ) = 1
"""

STREAM_VIDEO_WINDOW_STATS = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) AS window_start, video_id, {ACTIVITY_COUNTS},
        {MEAN_FRACTION} AS mean_fraction
    FROM {_ON_TIME_INTERACTIONS} GROUP BY ALL
"""

STREAM_EVENT_REDELIVERIES = """
    SELECT event, params, event_ts, min(received_at) AS first_received_at, count(*) AS deliveries
    FROM event_log GROUP BY ALL
"""

STREAM_LIKE_ATTRIBUTION = f"""
    SELECT l.user_id, l.video_id, l.event_ts AS liked_at, count(DISTINCT w.event_ts) AS matched_watches,
        max(w.percentage) AS best_percentage
    FROM (FROM {_ON_TIME_INTERACTIONS} WHERE is_like AND user_id IS NOT NULL) l
    LEFT JOIN (FROM {_ON_TIME_INTERACTIONS} WHERE is_watch) w ON l.user_id = w.user_id AND l.video_id = w.video_id
        AND w.event_ts BETWEEN l.event_ts - INTERVAL 10 MINUTE AND l.event_ts + INTERVAL 10 MINUTE
    GROUP BY ALL
"""

STREAM_REGION_LEADERS = f"""
    SELECT event_date, region, (row_number() OVER best_first)::INT AS list_position, video_id, watches
    FROM (
        SELECT event_date, geo.region, video_id, count(*) AS watches
        FROM {WATCHES} LEFT JOIN ({USER_FACTS_INIT}) USING (user_id)
        WHERE video_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
    )
    WINDOW best_first AS (PARTITION BY event_date, region ORDER BY watches DESC, video_id)
    QUALIFY list_position <= 10
"""
