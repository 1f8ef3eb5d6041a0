"""DuckDB reference queries that tests use to verify the content jobs' deterministic results."""

from watchloom.features.sql import RELATION_INIT
from watchloom.sources.sql import EMBEDDINGS, FILE_URI, INDEXABLE_EMBEDDINGS, OBJECTS

OBJECT_INVENTORY = f"""
    SELECT uri, if(len(split(uri, '/')) > 3, array_to_string(split(uri, '/')[4:], '/'), NULL) AS object_name,
        content_type, size_bytes, updated_at, coalesce(len(metadata), 0)::INT AS metadata_entries,
        post_id, post_timestamp, canister_id, has_repeated_name, row_number() OVER (ORDER BY uri) <= 10 AS in_preview
    FROM {OBJECTS}
"""

VIDEO_INDEX_MERGE = f"""
    SELECT uri, post_id, post_timestamp, canister_id, embedding FROM {INDEXABLE_EMBEDDINGS}
    QUALIFY embedded_at < '2024-06-01' OR min(embedded_at) OVER (PARTITION BY uri) >= '2024-06-01'
"""

VIDEO_INDEX_CURRENT = f"""
    SELECT uri, start_sec, embedded_at, post_id, post_timestamp, canister_id, embedding
    FROM {OBJECTS} JOIN video_embeddings USING (uri, version_id)
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = 1408 AND len(embedding) = 1408
    QUALIFY row_number() OVER (PARTITION BY uri, start_sec ORDER BY embedded_at DESC, embedding) = 1
"""

INDEX_COVERAGE_REPORT = f"""
    SELECT uri,
        CASE WHEN embedding_rows = 0 THEN 'backlog' WHEN objects = 0 THEN 'deleted' WHEN current = 0 THEN 'outdated'
            WHEN full_rows = 0 THEN 'failed' WHEN qualifying_rows = 0 THEN 'bad_metadata' ELSE 'ready' END AS status,
        embedding_rows, full_rows, qualifying_rows
    FROM (
        SELECT uri, count(o.uri) AS objects, count(*) FILTER (o.version_id = e.version_id) AS current,
            count(e.uri) AS embedding_rows, count(*) FILTER (is_full) AS full_rows,
            count(*) FILTER (is_full AND names_one_post) AS qualifying_rows
        FROM video_objects o FULL JOIN {EMBEDDINGS} e USING (uri) GROUP BY ALL
    )
"""


def _mean_vectors(source: str, group_key: str) -> str:
    return f"""(
        SELECT {group_key}, max(size) AS size, sqrt(sum(mean * mean)) AS length, list(mean ORDER BY place) AS mean
        FROM (
            SELECT {group_key}, place, count(*) AS size, avg(value) AS mean
            FROM (SELECT {group_key}, unnest(vector) AS value, generate_subscripts(vector, 1) AS place FROM {source})
            GROUP BY ALL
        )
        GROUP BY ALL
    )"""


_USABLE_ROWS = """(
    SELECT uri, embedding AS vector FROM video_embeddings
    WHERE len(embedding) = 1408 AND len(list_filter(embedding, lambda value: isfinite(value))) = 1408
)"""

VIDEO_VECTORS = f"""
    SELECT uri, size AS usable_rows, list_transform(mean, lambda value: value / length) AS vector
    FROM {_mean_vectors(_USABLE_ROWS, "uri")} WHERE length > 1e-9
"""

_LIKED_VECTORS = (
    f"({RELATION_INIT}) JOIN ({VIDEO_VECTORS}) ON uri = {FILE_URI} AND liked"
)

USER_TASTE_VECTORS = f"""
    SELECT user_id, size AS liked_videos, length AS focus, mean AS taste FROM {_mean_vectors(_LIKED_VECTORS, "user_id")}
"""

SIMILAR_TO_POPULAR_VIDEOS = f"""
    WITH videos AS MATERIALIZED ({VIDEO_VECTORS}),
    audiences AS (
        SELECT {FILE_URI} AS uri, count(*) AS audience FROM ({RELATION_INIT})
        WHERE last_watched_timestamp >= '2024-06-24' GROUP BY ALL
    ),
    seeds AS (FROM videos JOIN audiences USING (uri) ORDER BY audience DESC, uri LIMIT 100)
    SELECT seed_uri, (row_number() OVER best_first)::INT AS list_position, neighbor_uri, similarity
    FROM (
        SELECT s.uri AS seed_uri, v.uri AS neighbor_uri, list_dot_product(s.vector, v.vector) AS similarity
        FROM seeds s JOIN videos v ON s.uri <> v.uri
    )
    WINDOW best_first AS (PARTITION BY seed_uri ORDER BY round(similarity, 6) DESC, neighbor_uri)
    QUALIFY list_position <= 10
"""


def _embedding_queue(objects: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (ORDER BY uri) AS turn, coalesce(duration_sec > 0, false) AS is_readable,
            if(is_readable, ceil(duration_sec / 10), 1)::BIGINT AS new_rows
        FROM {objects}
    )"""


def _segments(queue: str) -> str:
    return f"""(
        SELECT turn, uri, start::INT AS start_sec,
            if(is_readable, least(start + 10, duration_sec), NULL)::INT AS end_sec,
            if(is_readable, 1408, 0) AS vector_length
        FROM (SELECT *, unnest(if(is_readable, range(0, duration_sec, 10), [NULL])) AS start FROM {queue})
    )"""


BACKLOG = _embedding_queue(f"{OBJECTS} ANTI JOIN video_embeddings USING (uri)")

BACKLOG_SEGMENTS = _segments(BACKLOG)

REPLACED_SEGMENTS = _segments(
    _embedding_queue(
        f"{OBJECTS} SEMI JOIN video_embeddings a USING (uri) ANTI JOIN video_embeddings b USING (uri, version_id)"
    )
)
