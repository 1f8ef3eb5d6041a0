"""DuckDB reference SQL for parsing the raw inputs. The ``sql`` modules of the other packages build on it.

These queries favor readability over performance. Tests compare the Spark job outputs against them.
"""


def _payload_field_sql(name: str) -> str:
    return f"CASE WHEN json_type(payload, '$.{name}') NOT IN ('OBJECT', 'ARRAY') THEN payload ->> '$.{name}' END"


def _metadata_entries_sql(name: str) -> str:
    return f"coalesce(list_filter(metadata, lambda entry: entry.name = '{name}'), [])"


def _with_post_metadata_sql(table: str) -> str:
    return f"""(
        SELECT * EXCLUDE (posts, stamps, creators),
            if(len(posts) = 1, posts[1].value, NULL) AS post_id,
            if(len(stamps) = 1, stamps[1].value, NULL) AS post_timestamp,
            if(len(creators) = 1, creators[1].value, NULL) AS canister_id,
            len(posts) = 1 AND len(stamps) = 1 AND len(creators) = 1 AS names_one_post,
            greatest(len(posts), len(stamps), len(creators)) > 1 AS has_repeated_name
        FROM (
            SELECT *, {_metadata_entries_sql("post_id")} AS posts, {_metadata_entries_sql("timestamp")} AS stamps,
                {_metadata_entries_sql("canister_id")} AS creators
            FROM {table}
        )
    )"""


PARSED_EVENTS = rf"""(
    SELECT event, event_ts, received_at, event_ts::DATE AS event_date, received_at::DATE AS received_date,
        payload IS NOT NULL AS is_well_formed,
        {_payload_field_sql("user_id")} AS user_id,
        {_payload_field_sql("video_id")} AS video_id,
        {_payload_field_sql("percentage_watched")} AS written,
        CASE WHEN regexp_full_match(written, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(written AS DOUBLE)) THEN try_cast(written AS DOUBLE) END AS percentage,
        coalesce(event = 'video_duration_watched' AND percentage <= 100, false) AS is_watch,
        coalesce(event = 'like_video', false) AS is_like,
        coalesce(event = 'share_video', false) AS is_share,
        params
    FROM (
        SELECT *, CASE WHEN json_valid(params) AND regexp_matches(params, '^\s*\{{') THEN params END AS payload
        FROM event_log
    )
)"""

INTERACTIONS = f"(FROM {PARSED_EVENTS} WHERE is_watch OR is_like OR is_share)"

WATCHES = f"(FROM {PARSED_EVENTS} WHERE is_watch)"

ACTIVITY_COUNTS = """
    count(*) FILTER (is_watch) AS watches, count(*) FILTER (is_like) AS likes, count(*) FILTER (is_share) AS shares
"""

MEAN_FRACTION = "avg(percentage / 100) FILTER (is_watch)"

DATED_SHARDS = """(
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(last_updated_date, '[0-9]{8}') AND last_updated_date >= '0001'
            THEN try_strptime(last_updated_date, '%Y%m%d')::DATE END AS last_updated_date
    )
    FROM user_shards
)"""

OBJECTS = _with_post_metadata_sql("video_objects")

EMBEDDINGS = f"(SELECT *, len(embedding) = 1408 AS is_full FROM {_with_post_metadata_sql('video_embeddings')})"

INDEXABLE_EMBEDDINGS = f"(FROM {EMBEDDINGS} WHERE is_full AND names_one_post)"

FILE_URI = "'store://clips/' || video_id || '.mp4'"
