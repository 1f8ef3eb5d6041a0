"""Reference DuckDB queries that tests use to verify the models' deterministic outputs."""

from watchloom.features.sql import RELATION_INIT
from watchloom.sources.sql import FILE_URI, WATCHES

CO_LIKED_VIDEOS = f"""
    WITH likes AS (
        SELECT user_id, video_id, count(*) OVER (PARTITION BY video_id) AS likers FROM ({RELATION_INIT}) WHERE liked
    ),
    partners AS (
        SELECT a.video_id, b.video_id AS related_video_id, count(*) AS co_likers,
            count(*) / (max(a.likers + b.likers) - count(*)) AS jaccard
        FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.video_id <> b.video_id
        GROUP BY ALL HAVING count(*) >= 2
    )
    SELECT video_id, (row_number() OVER best_first)::INT AS list_position, related_video_id, co_likers, jaccard
    FROM partners
    WINDOW best_first AS (PARTITION BY video_id ORDER BY jaccard DESC, co_likers DESC, related_video_id)
    QUALIFY list_position <= 10
"""

CO_LIKE_GROUPS = f"""
    WITH RECURSIVE mentions AS MATERIALIZED (
        SELECT video_id, related_video_id FROM ({CO_LIKED_VIDEOS}) WHERE list_position <= 3
    ),
    links AS MATERIALIZED (FROM mentions WHERE (related_video_id, video_id) IN (FROM mentions)),
    reach AS (
        SELECT video_id, video_id AS reached FROM links
        UNION SELECT reach.video_id, related_video_id FROM reach JOIN links ON reached = links.video_id
    )
    SELECT video_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""

NEXT_VIDEO_TRANSITIONS = f"""
    WITH steps AS (
        SELECT user_id, video_id, lead(video_id) OVER in_order AS next_video_id
        FROM (SELECT DISTINCT user_id, video_id, event_ts FROM {WATCHES})
        WHERE user_id IS NOT NULL AND video_id IS NOT NULL AND event_ts IS NOT NULL
        WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts, video_id)
        QUALIFY next_video_id <> video_id AND lead(event_ts) OVER in_order <= event_ts + INTERVAL 30 MINUTE
    )
    SELECT video_id, next_video_id, count(*) AS transitions, count(DISTINCT user_id) AS users,
        count(*) / sum(count(*)) OVER (PARTITION BY video_id) AS transition_share
    FROM steps GROUP BY video_id, next_video_id
"""

OBSERVED_FRACTIONS = f"""
    SELECT {FILE_URI} AS uri, avg(mean_percentage_watched) AS observed_fraction
    FROM ({RELATION_INIT}) WHERE user_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
"""

PAIRS_BY_PERIOD = f"""
    SELECT user_id, video_id, liked,
        count(*) FILTER (event_ts < '2024-06-17') > 0 AS watched_in_training,
        count(*) FILTER (event_ts >= '2024-06-17') > 0 AS watched_later
    FROM {WATCHES} JOIN ({RELATION_INIT}) USING (user_id, video_id) GROUP BY ALL
"""
