"""DuckDB SQL reference implementations of the feature tables, used to compute expected results in tests."""

from watchloom.sources.sql import DATED_SHARDS, INTERACTIONS, MEAN_FRACTION, WATCHES

WHOLE_LOG = "true"
EARLIER_LOG = "received_at < '2024-06-01'"

# Each measure's SQL expression over a relation row, and the fragments used to build its column names in each table.
_MEASURES = (
    {
        "value": "liked::INT",
        "name": "like",
        "plural": "likes",
        "short": "like",
        "total": "likes",
    },
    {
        "value": "shared::INT",
        "name": "share",
        "plural": "shares",
        "short": "share",
        "total": "shares",
    },
    {
        "value": "mean_percentage_watched",
        "name": "watch_percentage",
        "plural": "watch_percentage",
        "short": "watch",
        "total": "watches",
    },
)
_UPDATED = "last_update_timestamp"


def refresh_ctes(*run_filters: str) -> str:
    """Build a WITH clause in which ``<table>_<n>`` is a table's state after run n.

    Each filter is a SQL predicate that selects the interactions visible to one run.
    """
    ctes = [f"interactions AS MATERIALIZED {INTERACTIONS}"]
    for run, run_filter in enumerate(run_filters, start=1):
        for name, query in _refresh_sql(
            run, f"(FROM interactions WHERE {run_filter})"
        ).items():
            ctes.append(f"{name}_{run} AS MATERIALIZED ({query})")
    return "WITH " + ",\n".join(ctes)


def relation_sql(interactions: str) -> str:
    """Return SQL that builds the user-video relation from rows of ``INTERACTIONS``."""
    return f"""
        SELECT user_id, video_id,
            max(event_ts) FILTER (is_watch) AS last_watched_timestamp, {MEAN_FRACTION} AS mean_percentage_watched,
            max(event_ts) FILTER (is_like AND is_named) AS last_liked_timestamp, bool_or(is_like AND is_named) AS liked,
            max(event_ts) FILTER (is_share AND is_named) AS last_shared_timestamp,
            bool_or(is_share AND is_named) AS shared
        FROM (SELECT *, user_id IS NOT NULL AND video_id IS NOT NULL AS is_named FROM {interactions})
        GROUP BY ALL HAVING bool_or(is_watch)
    """


def popularity_sql(
    pairs: str, since: str, within: str = "NULL", flat_stddev: str = "NULL"
) -> str:
    """Return SQL that scores relation rows per video and partition (``part``).

    The output includes ``like_z``, ``watch_z``, their shifted values and ``score``.
    """

    def z_score_sql(rate: str) -> str:
        stddev = f"stddev_samp({rate}) OVER peers"
        return f"({rate} - avg({rate}) OVER peers) / if({stddev} >= 1e-12, {stddev}, {flat_stddev})"

    return f"""(
        SELECT *, like_z - watch_z AS lead, 1 + (abs(lead) + lead) / 2 AS like_shifted,
            1 + (abs(lead) - lead) / 2 AS watch_shifted, 2 / (1 / (1 + 1e-9) + 1 / (1 + abs(lead) + 1e-9)) AS score
        FROM (
            SELECT video_id, {within} AS part,
                {z_score_sql("avg(liked::INT)")} AS like_z, {z_score_sql("avg(mean_percentage_watched)")} AS watch_z
            FROM {pairs} WHERE last_watched_timestamp >= {since}
            GROUP BY video_id, part WINDOW peers AS (PARTITION BY part)
        )
    )"""


def _format_per_measure(template: str) -> str:
    return ", ".join(template.format(**measure) for measure in _MEASURES)


def _pooled_mean_sql(column: str, count_col: str) -> str:
    return f"(o.{column} * o.{count_col} + n.{column} * n.{count_col}) / nullif(o.{count_col} + n.{count_col}, 0)"


def _stddev(column: str, mean_col: str, count_col: str) -> str:
    pooled_mean = _pooled_mean_sql(mean_col, count_col)
    sum_of_squares = " + ".join(
        f"({side}.{count_col} - 1) * {side}.{column} ** 2 + {side}.{count_col} * ({side}.{mean_col} - {pooled_mean}) ** 2"
        for side in ("o", "n")
    )
    return f"nullif(try(sqrt(({sum_of_squares}) / nullif(o.{count_col} + n.{count_col} - 1, 0))), 'nan')"


def _score(prefix: str) -> str:
    like, share, watch = (
        f"({prefix}normalized_{measure['short']}_perc + 120)" for measure in _MEASURES
    )
    return f"3 * {like} * {share} * {watch} / nullif({like} + {share} + {watch}, 0)"


def _upsert_sql(
    target: str, batch: str, key: str, update_exprs: str, insert_exprs: str = "*"
) -> str:
    return f"""
        WITH o AS ({target}), n AS ({batch})
        FROM o ANTI JOIN n USING ({key})
        UNION ALL BY NAME SELECT {insert_exprs} FROM n ANTI JOIN o USING ({key})
        UNION ALL BY NAME SELECT {update_exprs} FROM o JOIN n USING ({key})
    """


def _refresh_sql(run: int, interactions: str) -> dict[str, str]:
    def watermark_sql(table: str) -> str:
        column = "last_watched_timestamp" if table == "relation" else _UPDATED
        return (
            f"(SELECT max({column}) FROM {table}_{run - 1})"
            if run > 1
            else "NULL::TIMESTAMP"
        )

    def new_rows_sql(source: str, time_col: str, table: str) -> str:
        return f"(FROM {source} WHERE {watermark_sql(table)} IS NULL OR {time_col} > {watermark_sql(table)})"

    def merge_sql(
        table: str, batch: str, key: str, update_exprs: str, insert_exprs: str = "*"
    ) -> str:
        target = f"FROM {table}_{run - 1} WHERE {watermark_sql(table)} IS NOT NULL"
        return (
            batch
            if run == 1
            else _upsert_sql(
                target, batch, key, f"n.* REPLACE ({update_exprs})", insert_exprs
            )
        )

    def z_score_sql(rate: str) -> str:
        global_mean, global_stddev = (
            f"(SELECT {column} FROM global_stats_{run})"
            for column in (mean_col, stddev_col)
        )
        return f"({rate} - {global_mean}) / if({global_stddev} < 0.01, 0.01, {global_stddev})"

    user_columns = _format_per_measure("""
        avg({value}) AS user_{name}_avg, stddev_samp({value}) AS user_{name}_stddev,
        user_{name}_avg - user_{name}_avg ** 2 AS user_normalized_{name}_avg,
        (1 - user_{name}_avg) * user_{name}_stddev AS user_normalized_{name}_stddev,
        count(*) FILTER ('{total}' = 'watches' OR {value} = 1) AS total_{total}
    """)
    user_updates = _format_per_measure(f"""
        {_pooled_mean_sql("user_{name}_avg", "total_watches")} AS user_{{name}}_avg,
        {_stddev("user_{name}_stddev", "user_{name}_avg", "total_watches")} AS user_{{name}}_stddev,
        o.user_{{name}}_avg - o.user_{{name}}_avg ** 2 AS user_normalized_{{name}}_avg,
        (1 - o.user_{{name}}_avg) * o.user_{{name}}_stddev AS user_normalized_{{name}}_stddev,
        o.total_{{total}} + n.total_{{total}} AS total_{{total}}
    """)
    user_batch = f"""
        SELECT user_id, {user_columns}, max(last_watched_timestamp) AS {_UPDATED}
        FROM {new_rows_sql(f"relation_{run}", "last_watched_timestamp", "user_metrics")} GROUP BY user_id
    """

    rate_col = "user_normalized_{name}_perc"
    count_col = "total_impressions"
    impressions_update = f"o.{count_col} + coalesce(n.{count_col}, 0) AS {count_col}"
    video_batch = f"""
        SELECT video_id, {_format_per_measure("avg(coalesce({value} * (1 - user_{name}_avg), 0)) AS " + rate_col)},
            count(user_id) AS {count_col}, max(last_watched_timestamp) AS {_UPDATED}
        FROM {new_rows_sql(f"relation_{run}", "last_watched_timestamp", "video_stats")}
        LEFT JOIN user_metrics_{run} USING (user_id) GROUP BY video_id
    """
    video_updates = f"{_format_per_measure(f'{_pooled_mean_sql(rate_col, count_col)} AS {rate_col}')}, {impressions_update}"

    mean_col = "global_avg_user_normalized_{plural}"
    stddev_col = "global_stddev_user_normalized_{plural}"
    global_batch = f"""
        SELECT 1 AS one, {_format_per_measure(f"avg({rate_col}) AS {mean_col}, stddev_samp({rate_col}) AS {stddev_col}")},
            sum({count_col})::BIGINT AS {count_col}, max({_UPDATED}) AS {_UPDATED}
        FROM {new_rows_sql(f"video_stats_{run}", _UPDATED, "global_stats")}
    """
    global_updates = f"""
        {_format_per_measure(f"coalesce({_pooled_mean_sql(mean_col, count_col)}, o.{mean_col}) AS {mean_col}")},
        {_format_per_measure(f"coalesce({_stddev(stddev_col, mean_col, count_col)}, o.{stddev_col}) AS {stddev_col}")},
        {impressions_update}, coalesce(n.{_UPDATED}, o.{_UPDATED}) AS {_UPDATED}
    """

    quality_rate_col = "{short}_percentage_un"
    z_col = "normalized_{short}_perc"
    quality_batch = f"""
        SELECT *, {_score("")} AS quality_score FROM (
            SELECT video_id, {_format_per_measure(f"{rate_col} AS {quality_rate_col}")}, {_format_per_measure(f"{z_score_sql(rate_col)} AS {z_col}")}, {count_col}, {_UPDATED}
            FROM {new_rows_sql(f"video_stats_{run}", _UPDATED, "video_quality")}
        )
    """
    quality_updates = f"""
        {_format_per_measure(f"{_pooled_mean_sql(quality_rate_col, count_col)} AS {quality_rate_col}, coalesce({z_score_sql(f'o.{quality_rate_col}')}, 0) AS {z_col}")},
        {impressions_update}, {_score("o.")} AS quality_score
    """
    filled_z_scores = _format_per_measure(
        f"coalesce({z_col}, if({watermark_sql('video_quality')} IS NULL, NULL, 0)) AS {z_col}"
    )

    relation_batch = relation_sql(new_rows_sql(interactions, "event_ts", "relation"))
    relation_updates = "o.liked OR n.liked AS liked, o.shared OR n.shared AS shared"
    return {
        "relation": merge_sql(
            "relation", relation_batch, "user_id, video_id", relation_updates
        ),
        "user_metrics": merge_sql("user_metrics", user_batch, "user_id", user_updates),
        "video_stats": merge_sql("video_stats", video_batch, "video_id", video_updates),
        "global_stats": merge_sql("global_stats", global_batch, "one", global_updates),
        "video_quality": merge_sql(
            "video_quality",
            quality_batch,
            "video_id",
            quality_updates,
            f"* REPLACE ({filled_z_scores})",
        ),
    }


_BUILD_CTES = refresh_ctes(WHOLE_LOG)
_MERGE_CTES = refresh_ctes(EARLIER_LOG, WHOLE_LOG)

RELATION_INIT = relation_sql(INTERACTIONS)
USER_METRICS_INIT = f"{_BUILD_CTES} SELECT * FROM user_metrics_1"
VIDEO_STATS_INIT = f"{_BUILD_CTES} SELECT * FROM video_stats_1"
GLOBAL_STATS_INIT = f"{_BUILD_CTES} SELECT * EXCLUDE (one) FROM global_stats_1"
VIDEO_QUALITY_INIT = f"{_BUILD_CTES} SELECT * FROM video_quality_1"

RELATION_MERGE = f"{_MERGE_CTES} SELECT * FROM relation_2"
USER_METRICS_MERGE = f"{_MERGE_CTES} SELECT * FROM user_metrics_2"
VIDEO_STATS_MERGE = f"{_MERGE_CTES} SELECT * FROM video_stats_2"
GLOBAL_STATS_MERGE = f"{_MERGE_CTES} SELECT * EXCLUDE (one) FROM global_stats_2"
VIDEO_QUALITY_MERGE = f"{_MERGE_CTES} SELECT * FROM video_quality_2"

USER_METRICS_EXACT_MERGE = USER_METRICS_INIT


def user_facts_sql(condition: str) -> str:
    """Return SQL that selects each user's latest record among the export rows matching ``condition``."""
    return f"""
        SELECT * EXCLUDE (shard_date) FROM {DATED_SHARDS} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_updated_date DESC NULLS LAST, shard_date DESC) = 1
    """


_EARLIER_FACTS = user_facts_sql("shard_date < '2024-06-28'")

USER_FACTS_INIT = user_facts_sql("true")
USER_FACTS_MERGE = _upsert_sql(
    _EARLIER_FACTS,
    user_facts_sql("last_updated_date >= '2024-06-29'"),
    "user_id",
    "n.*",
)

RELATION_FACTS_ENRICHMENT = f"""
    SELECT r.user_id, video_id, liked, mean_percentage_watched, b.user_id IS NOT NULL AS had_facts,
        a.user_id IS NOT NULL AS has_facts, b.geo.region AS region_before, a.geo.region AS region, a.last_updated_date
    FROM ({RELATION_INIT}) r
    LEFT JOIN ({_EARLIER_FACTS}) b ON r.user_id = b.user_id LEFT JOIN ({USER_FACTS_MERGE}) a ON r.user_id = a.user_id
"""

USER_REGION_CHECKED_UPSERT = f"""
    WITH stored AS (SELECT user_id, geo.region FROM ({_EARLIER_FACTS})),
    feed AS (
        SELECT user_id, geo.region, count(*) OVER (PARTITION BY user_id) AS source_rows
        FROM user_shards WHERE shard_date >= '2024-06-28'
    )
    SELECT user_id, region, 'inserted' AS outcome, source_rows FROM feed ANTI JOIN stored USING (user_id)
    UNION ALL SELECT user_id, region, 'kept', 0 FROM stored ANTI JOIN feed USING (user_id)
    UNION ALL SELECT user_id, region, 'updated', 1 FROM feed SEMI JOIN stored USING (user_id) WHERE source_rows = 1
    UNION ALL SELECT DISTINCT user_id, stored.region, 'conflict', source_rows
        FROM stored JOIN feed USING (user_id) WHERE source_rows > 1
"""

_WEEK_START = "'2024-06-24'"
_QUARTER_START = "'2024-04-02'"

GLOBAL_POPULAR_L7D = f"""
    SELECT video_id, like_shifted AS normalized_like_perc_p, watch_shifted AS normalized_watch_perc_p,
        score AS global_popularity_score
    FROM {popularity_sql(f"({RELATION_INIT})", _WEEK_START)}
"""

GLOBAL_POPULAR_L90D = f"""
    SELECT video_id, like_z AS normalized_like_perc, watch_z AS normalized_watch_perc, score AS global_popularity_score
    FROM {popularity_sql(f"({RELATION_INIT})", _QUARTER_START)}
"""

PAIRS_WITH_FACTS = (
    f"(FROM ({RELATION_INIT}) LEFT JOIN ({USER_FACTS_INIT}) USING (user_id))"
)


def _local_popular_sql(since: str) -> str:
    return f"""
        SELECT video_id, part AS region, like_z AS normalized_like_perc, watch_z AS normalized_watch_perc,
            score AS local_popularity_score
        FROM {popularity_sql(PAIRS_WITH_FACTS, since, within="geo.region", flat_stddev="100")}
    """


LOCAL_POPULAR_L7D = _local_popular_sql(_WEEK_START)
LOCAL_POPULAR_L90D = _local_popular_sql(_QUARTER_START)


def _event_counts_sql(condition: str) -> str:
    return f"""
        SELECT event_ts::DATE AS event_date, event AS event_name, count(*) AS event_count
        FROM event_log WHERE event_ts IS NOT NULL AND {condition} GROUP BY ALL
    """


def _latest_event_counts_sql(condition: str) -> str:
    return f"SELECT * FROM ({_event_counts_sql(condition)}) QUALIFY dense_rank() OVER (ORDER BY event_date DESC) <= 100"


ALL_EVENT_COUNTS = _event_counts_sql(WHOLE_LOG)
EVENT_COUNTS_INIT = _latest_event_counts_sql(WHOLE_LOG)

EVENT_COUNTS_MERGE = _upsert_sql(
    _latest_event_counts_sql("received_at < '2024-06-30 12:00:00'"),
    _event_counts_sql("event_ts::DATE = '2024-06-30'"),
    "event_date, event_name",
    "n.*",
)

EVENT_COUNTS_LATE_BACKFILL = """
    SELECT event_ts::DATE AS event_date, event AS event_name,
        count(*) FILTER (received_at < '2024-06-24') AS old_count, count(*) AS new_count
    FROM event_log WHERE event_ts IS NOT NULL GROUP BY ALL HAVING new_count > old_count
"""

POOLED_WATCH_STATS = f"""
    SELECT video_id, count(DISTINCT coalesce(event_date, 'infinity')) AS days, count(*) AS watches,
        avg(percentage / 100) AS mean_fraction, stddev_samp(percentage / 100) AS stddev_fraction
    FROM {WATCHES} GROUP BY video_id
"""
