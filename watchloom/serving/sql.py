"""DuckDB reference SQL for the predefined serving queries, used as expected results in tests."""

from watchloom.features import sql as features
from watchloom.sources.sql import (
    FILE_URI,
    INDEXABLE_EMBEDDINGS,
    INTERACTIONS,
    OBJECTS,
    PARSED_EVENTS,
)


def _list_position_sql(group_col: str) -> str:
    return f"(row_number() OVER (PARTITION BY {group_col} ORDER BY round(score, 6) DESC, video_id))::INT AS list_position"


def _popularity_rank_sql(ranking_query: str) -> str:
    return f"""(
        SELECT video_id, row_number() OVER (ORDER BY round(global_popularity_score, 6) DESC, video_id) AS place,
            count(*) OVER () AS places
        FROM ({ranking_query}) WHERE video_id IS NOT NULL AND global_popularity_score IS NOT NULL
    )"""


def _ranking_as_of_sql(date_expr: str) -> str:
    pairs_query = features.relation_sql(
        f"(FROM interactions WHERE received_at < {date_expr})"
    )
    return f"""
        SELECT {date_expr} AS as_of_date, {_list_position_sql("part")}, video_id, score
        FROM {features.popularity_sql(f"({pairs_query})", since=f"{date_expr} - 7")}
        WHERE video_id IS NOT NULL AND score IS NOT NULL QUALIFY list_position <= 100
    """


_REGIONAL_SCORES = f"""(
    SELECT region, video_id, local_popularity_score AS score
    FROM ({features.LOCAL_POPULAR_L7D}) WHERE video_id IS NOT NULL
)"""

REGION_TOP_VIDEOS = f"""
    SELECT region, {_list_position_sql("region")}, video_id, score, post_id, canister_id
    FROM {_REGIONAL_SCORES} LEFT JOIN {OBJECTS} ON uri = {FILE_URI} QUALIFY list_position <= 50
"""

USER_FEED_CANDIDATES = f"""
    WITH viewers AS (
        SELECT user_id, geo.region AS home, list(video_id) AS watched
        FROM {features.PAIRS_WITH_FACTS} WHERE user_id IS NOT NULL GROUP BY ALL
    )
    SELECT user_id, {_list_position_sql("user_id")}, region, video_id, score
    FROM viewers JOIN {_REGIONAL_SCORES} ON home IS NOT DISTINCT FROM region
    WHERE NOT list_contains(watched, video_id) QUALIFY list_position <= 20
"""

TRENDING_VIDEOS = f"""
    SELECT video_id, w.place AS rank_7d, q.place AS rank_90d, q.place / q.places - w.place / w.places AS rise
    FROM {_popularity_rank_sql(features.GLOBAL_POPULAR_L7D)} w JOIN {_popularity_rank_sql(features.GLOBAL_POPULAR_L90D)} q USING (video_id)
"""

POPULARITY_HISTORY = (
    f"WITH interactions AS MATERIALIZED {INTERACTIONS}"
    + " UNION ALL ".join(
        _ranking_as_of_sql(f"DATE '2024-06-18' + {days}") for days in range(14)
    )
)

UNWATCHED_VIDEOS = rf"""
    SELECT video_id, updated_at, duration_sec, count(received_at) AS other_events
    FROM (SELECT *, regexp_extract(uri, '^store://clips/([^/]+)\.mp4$', 1) AS video_id FROM video_objects)
    LEFT JOIN {PARSED_EVENTS} USING (video_id)
    WHERE video_id <> '' GROUP BY ALL HAVING count(*) FILTER (is_watch) = 0
"""

VIDEO_FEATURE_TABLE = f"""
    SELECT video_id, total_impressions, quality_score,
        w.global_popularity_score AS popularity_7d, q.global_popularity_score AS popularity_90d,
        uri IS NOT NULL AS has_file, duration_sec,
        {FILE_URI} IN (SELECT uri FROM {INDEXABLE_EMBEDDINGS}) AS is_indexable
    FROM ({features.VIDEO_QUALITY_INIT})
    LEFT JOIN ({features.GLOBAL_POPULAR_L7D}) w USING (video_id)
    LEFT JOIN ({features.GLOBAL_POPULAR_L90D}) q USING (video_id)
    LEFT JOIN video_objects ON uri = {FILE_URI}
    WHERE video_id IS NOT NULL
"""

USER_FEATURE_TABLE = f"""
    SELECT user_id, f.user_id IS NOT NULL AS has_facts, geo.region, device.operating_system,
        user_ltv.sessions AS lifetime_sessions,
        coalesce(list_unique(list_transform(audiences, lambda audience: audience.name)), 0)::INT AS audience_count,
        coalesce(total_watches, 0) AS total_watches, user_like_avg, user_share_avg, user_watch_percentage_avg,
        (DATE '2024-07-01' - last_update_timestamp::DATE)::INT AS idle_days
    FROM ({features.USER_FACTS_INIT}) f FULL JOIN ({features.USER_METRICS_INIT}) USING (user_id)
    WHERE user_id IS NOT NULL
"""

CREATOR_QUALITY = f"""
    SELECT canister_id, count(*) AS files, count(video_id) AS scored_videos,
        coalesce(sum(q.total_impressions), 0)::BIGINT AS total_impressions,
        sum(quality_score * q.total_impressions) / nullif(sum(q.total_impressions), 0) AS mean_quality,
        first(video_id ORDER BY round(quality_score, 4) DESC NULLS LAST, video_id) AS best_video_id
    FROM {OBJECTS} LEFT JOIN ({features.VIDEO_QUALITY_INIT}) q ON uri = {FILE_URI} AND quality_score IS NOT NULL
    WHERE canister_id IS NOT NULL GROUP BY canister_id
"""
