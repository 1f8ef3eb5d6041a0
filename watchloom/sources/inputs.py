"""The four raw input tables. Each is a file or directory named ``<name>.parquet`` in the data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from watchloom.storage.files import Location


@dataclass(frozen=True)
class InputTable:
    """A raw input table with an explicit schema to avoid schema inference."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table. Partition columns are discovered from ``column=value`` subdirectories."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int | None = 64 << 30
    ) -> DataFrame:
        """Stream the table's existing and new files in micro-batches capped at roughly ``batch_bytes``."""
        reader = spark.readStream.schema(self.schema)
        if batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        if Location(spark, self.path(data_dir)).is_folder():
            return reader.parquet(self.path(data_dir))
        # The streaming source requires a literal path to be a directory, so use a glob to match a single file.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


_OBJECT_COLUMNS = """
    uri string, version_id bigint, content_type string, size_bytes bigint, md5_hash string,
    updated_at timestamp_ntz, metadata array<struct<name: string, value: string>>
"""

EVENT_LOG = InputTable(
    "event_log",
    "event string, params string, event_ts timestamp_ntz, received_at timestamp_ntz",
)

USER_SHARDS = InputTable(
    "user_shards",
    """
    user_id string,
    shard_date date,
    user_info struct<last_active_timestamp_micros: bigint, user_first_touch_timestamp_micros: bigint>,
    device struct<operating_system: string, category: string, mobile_brand_name: string, unified_screen_name: string>,
    geo struct<city: string, region: string, country: string, continent: string>,
    audiences array<struct<name: string, membership_start_timestamp_micros: bigint, npa: boolean>>,
    user_properties array<struct<name: string, string_value: string>>,
    user_ltv struct<revenue_in_usd: double, sessions: bigint, engagement_time_millis: bigint, purchases: bigint>,
    predictions struct<purchase_score_7d: double, churn_score_7d: double>,
    privacy_info struct<is_limited_ad_tracking: string, is_ads_personalization_allowed: string>,
    occurrence_date string,
    last_updated_date string
    """,
)

VIDEO_OBJECTS = InputTable("video_objects", f"{_OBJECT_COLUMNS}, duration_sec int")

VIDEO_EMBEDDINGS = InputTable(
    "video_embeddings",
    f"""
    {_OBJECT_COLUMNS},
    embedding array<double>, embed_status string, start_sec int, end_sec int, embedded_at timestamp_ntz
    """,
)
