"""DuckDB SQL reference implementations of the audits, used to verify results in tests."""

from watchloom.features import sql as features
from watchloom.sources.sql import INTERACTIONS, PARSED_EVENTS

EVENT_PAYLOAD_EXTRACT = f"""
    SELECT event, user_id, video_id, percentage AS percentage_watched, event_ts, received_at,
        CASE WHEN NOT is_well_formed THEN 'bad_json' WHEN user_id IS NULL THEN 'no_user'
            WHEN video_id IS NULL THEN 'no_video' WHEN event_ts IS NULL THEN 'no_time'
            WHEN is_like OR is_share THEN NULL
            WHEN percentage IS NULL THEN 'bad_percentage' WHEN percentage > 100 THEN 'over_100' END AS problem
    FROM {PARSED_EVENTS} WHERE event = 'video_duration_watched' OR is_like OR is_share
"""

EVENT_QUALITY_DAILY = f"""
    SELECT received_date, count(*) AS total_rows, count(*) - count(event) AS unnamed_rows,
        count(*) FILTER (NOT is_well_formed) AS bad_json_rows, count(*) - count(event_ts) AS untimed_rows,
        count(*) FILTER (received_at > event_ts + INTERVAL 1 HOUR) AS late_rows,
        count(*) FILTER (delivery > 1) AS repeated_rows,
        count(*) FILTER (event = 'video_duration_watched' AND percentage > 100) AS over_100_rows
    FROM (
        SELECT *, row_number() OVER (PARTITION BY event, params, event_ts ORDER BY received_at) AS delivery
        FROM {PARSED_EVENTS}
    )
    GROUP BY ALL
"""

EVENT_COUNT_ANOMALIES = f"""
    WITH counts AS ({features.EVENT_COUNTS_INIT}),
    series AS (
        SELECT event_name, unnest((SELECT list(DISTINCT event_date) FROM counts)) AS event_date
        FROM (SELECT DISTINCT event_name FROM counts)
    ),
    filled AS (
        SELECT event_date, event_name, coalesce(max(event_count), 0) AS event_count
        FROM (FROM counts UNION ALL BY NAME FROM series) GROUP BY ALL
    )
    SELECT *, avg(event_count) OVER week AS baseline_mean, stddev_samp(event_count) OVER week AS baseline_stddev,
        (event_count - baseline_mean) / greatest(baseline_stddev, 1) AS z_score,
        round(abs(z_score), 6) >= 3 AS is_anomaly
    FROM filled
    WINDOW week AS (PARTITION BY event_name ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER week = 7
"""

WATERMARK_LOSS_REPORT = f"""
    WITH marked AS (
        SELECT *, max(event_ts) FILTER (is_watch AND {features.EARLIER_LOG}) OVER () AS mark FROM {INTERACTIONS}
    ),
    judged AS (
        SELECT *,
            CASE WHEN event_ts IS NULL THEN 'no_time' WHEN event_ts <= mark THEN 'late' WHEN is_watch THEN 'merged'
                WHEN user_id IS NULL OR video_id IS NULL THEN 'null_id'
                WHEN bool_or(is_watch AND (mark IS NULL OR event_ts > mark)) OVER (PARTITION BY user_id, video_id)
                THEN 'merged' ELSE 'no_watch' END AS outcome
        FROM marked
    )
    SELECT received_date, event, outcome, count(*) AS row_count
    FROM judged WHERE NOT {features.EARLIER_LOG} GROUP BY ALL
"""

RELATION_MERGE_DRIFT = f"""
    SELECT * FROM (
        SELECT user_id, video_id, m.liked IS NULL AS missing,
            NOT missing AND abs(m.mean_percentage_watched - r.mean_percentage_watched) > 1e-9 AS mean_differs,
            NOT missing AND (m.liked <> r.liked OR m.shared <> r.shared) AS flags_differ,
            NOT missing AND (
                m.last_watched_timestamp IS DISTINCT FROM r.last_watched_timestamp
                OR m.last_liked_timestamp IS DISTINCT FROM r.last_liked_timestamp
                OR m.last_shared_timestamp IS DISTINCT FROM r.last_shared_timestamp
            ) AS times_differ
        FROM ({features.RELATION_INIT}) r LEFT JOIN ({features.RELATION_MERGE}) m USING (user_id, video_id)
    )
    WHERE user_id IS NOT NULL AND video_id IS NOT NULL AND (missing OR mean_differs OR flags_differ OR times_differ)
"""

VIDEO_QUALITY_DRIFT = f"""
    SELECT video_id, r.total_impressions AS rebuilt_impressions, m.total_impressions AS merged_impressions,
        merged_impressions / nullif(rebuilt_impressions, 0) AS impression_ratio,
        r.quality_score AS rebuilt_score, m.quality_score AS merged_score, merged_score - rebuilt_score AS score_gap
    FROM ({features.VIDEO_QUALITY_INIT}) r LEFT JOIN ({features.VIDEO_QUALITY_MERGE}) m USING (video_id)
    WHERE video_id IS NOT NULL
"""

_PAST_WINDOWS = {7: "'2024-06-17'", 90: "'2024-03-26'"}
_PAST_RANKINGS = " UNION ALL ".join(f"""
    SELECT 'global_popular_l{days}d', video_id, NULL, score FROM {features.popularity_sql("relation_1", since)}
    UNION ALL SELECT 'local_popular_l{days}d', video_id, part, score
    FROM {features.popularity_sql("relation_1 LEFT JOIN facts USING (user_id)", since, "geo.region", "100")}
    """ for days, since in _PAST_WINDOWS.items())

RANKING_BACKTEST = f"""
    {features.refresh_ctes("received_at < '2024-06-24'")},
    facts AS ({features.user_facts_sql("shard_date < '2024-06-24'")}),
    scores (ranking, video_id, region, score) AS (
        SELECT 'video_quality_init', video_id, NULL::VARCHAR, quality_score FROM video_quality_1
        UNION ALL {_PAST_RANKINGS}
    ),
    cases AS (
        FROM (VALUES ('global_popular_l7d'), ('global_popular_l90d'), ('local_popular_l7d'), ('local_popular_l90d'),
            ('video_quality_init')) r(ranking), (VALUES ('liked'), ('shared')) o(outcome)
    ),
    new_pairs AS (
        SELECT video_id, geo.region, liked, shared
        FROM ({features.RELATION_INIT}) ANTI JOIN relation_1 USING (user_id, video_id) LEFT JOIN facts USING (user_id)
        WHERE user_id IS NOT NULL AND video_id IS NOT NULL
    ),
    scored AS MATERIALIZED (
        SELECT ranking, outcome, round(score, 6) AS score, if(outcome = 'liked', liked, shared) AS is_positive
        FROM new_pairs p JOIN scores s USING (video_id) JOIN cases USING (ranking)
        WHERE score IS NOT NULL AND (ranking NOT LIKE 'local%' OR p.region IS NOT DISTINCT FROM s.region)
    ),
    duels AS (
        SELECT ranking, outcome, avg((sign(a.score - b.score) + 1) / 2) AS auc
        FROM scored a JOIN scored b USING (ranking, outcome) WHERE a.is_positive AND NOT b.is_positive GROUP BY ALL
    )
    SELECT ranking, outcome, (SELECT count(*) FROM new_pairs) AS test_pairs, count(score) AS scored_pairs,
        count(*) FILTER (is_positive) AS positives, any_value(auc) AS auc
    FROM cases LEFT JOIN scored USING (ranking, outcome) LEFT JOIN duels USING (ranking, outcome)
    GROUP BY ranking, outcome
"""
