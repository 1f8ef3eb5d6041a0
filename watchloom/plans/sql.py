"""DuckDB reference queries for the multi-table job reports, used as expected results in tests."""

from watchloom.embeddings.sql import BACKLOG, BACKLOG_SEGMENTS, REPLACED_SEGMENTS
from watchloom.features import sql as features
from watchloom.features.sql import EARLIER_LOG, WHOLE_LOG, refresh_ctes
from watchloom.sources.sql import INDEXABLE_EMBEDDINGS

NIGHTLY_REFRESH_RUN = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, avg({score}) AS mean_score, max({score}) AS top_score
    FROM ({query})
    """
    for name, query, score in (
        ("relation", features.RELATION_INIT, "NULL::DOUBLE"),
        ("user_facts", features.USER_FACTS_INIT, "NULL::DOUBLE"),
        ("event_counts", features.EVENT_COUNTS_INIT, "NULL::DOUBLE"),
        ("global_popular_l7d", features.GLOBAL_POPULAR_L7D, "global_popularity_score"),
        (
            "global_popular_l90d",
            features.GLOBAL_POPULAR_L90D,
            "global_popularity_score",
        ),
        ("local_popular_l7d", features.LOCAL_POPULAR_L7D, "local_popularity_score"),
        ("local_popular_l90d", features.LOCAL_POPULAR_L90D, "local_popularity_score"),
    )
)


def _table_state_sql(run: int, table: str, watermark_col: str, total_expr: str) -> str:
    previous_watermark = (
        f"(SELECT max({watermark_col}) FROM {table}_{run - 1})" if run > 1 else "NULL"
    )
    return f"""
        SELECT {run} AS run_number, '{table}' AS table_name, if({previous_watermark} IS NULL, 'init', 'merge') AS run_mode,
            count(*) AS row_count, max({watermark_col}) AS high_mark, coalesce(sum({total_expr}), 0)::BIGINT AS total
        FROM {table}_{run}
    """


FEATURE_REFRESH_RUN = refresh_ctes(
    "false", EARLIER_LOG, WHOLE_LOG, WHOLE_LOG
) + " UNION ALL ".join(
    _table_state_sql(run, *table_spec)
    for run in (1, 2, 3, 4)
    for table_spec in (
        ("relation", "last_watched_timestamp", "liked::INT"),
        ("user_metrics", "last_update_timestamp", "total_watches"),
        ("video_stats", "last_update_timestamp", "total_impressions"),
        ("global_stats", "last_update_timestamp", "total_impressions"),
        ("video_quality", "last_update_timestamp", "total_impressions"),
    )
)

FEATURE_REFRESH_RESTART = f"""
    SELECT video_id, last_update_timestamp, total_impressions, normalized_watch_perc, quality_score
    FROM ({features.VIDEO_QUALITY_MERGE})
"""

FEATURE_REFRESH_DAILY_REPLAY = f"""
    {refresh_ctes(*(f"received_at < DATE '2024-06-24' + {days}" for days in range(8)))}
    SELECT * FROM video_quality_8
"""

EMBED_BACKLOG = f"SELECT * EXCLUDE (turn) FROM {BACKLOG_SEGMENTS} WHERE turn <= 10000"

EMBED_REPLACED_FILES = f"SELECT * EXCLUDE (turn) FROM {REPLACED_SEGMENTS}"

EMBED_AND_INDEX_RUN = f"""
    SELECT uri, count(*) AS index_rows, false AS is_new, min(post_id) AS post_id, min(canister_id) AS canister_id
    FROM {INDEXABLE_EMBEDDINGS} GROUP BY uri
    UNION ALL
    SELECT uri, new_rows, true, post_id, canister_id
    FROM {BACKLOG} WHERE turn <= 10000 AND is_readable AND names_one_post
"""

EMBED_BACKLOG_DRAIN = f"""
    SELECT ceil(turn / 10000)::INT AS run_number, count(*) AS objects,
        count(*) FILTER (NOT is_readable) AS failed_objects,
        sum(new_rows)::BIGINT AS rows_added, min(uri) AS first_uri, max(uri) AS last_uri
    FROM {BACKLOG} GROUP BY ALL
"""
