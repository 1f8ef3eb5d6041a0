"""Column expressions for object storage URIs and (name, value) metadata arrays."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

CLIP_PREFIX = "store://clips/"
CLIP_SUFFIX = ".mp4"

# Maps each column that identifies a post to its source metadata key.
POST_METADATA = {
    "post_id": "post_id",
    "post_timestamp": "timestamp",
    "canister_id": "canister_id",
}


def file_uri(video_id: Column) -> Column:
    """Build the URI of a video file."""
    return F.concat(F.lit(CLIP_PREFIX), video_id, F.lit(CLIP_SUFFIX))


def video_id_from_uri(uri: Column) -> Column:
    """Extract the video id from a URI, or return null if it does not match the ``file_uri`` format."""
    video_id = F.substring(
        uri, len(CLIP_PREFIX) + 1, F.length(uri) - len(CLIP_PREFIX + CLIP_SUFFIX)
    )
    return F.when(uri.startswith(CLIP_PREFIX) & uri.endswith(CLIP_SUFFIX), video_id)


def object_name(uri: Column) -> Column:
    """Return the undecoded path after ``scheme://bucket/``, or null if the URI has fewer than three slashes."""
    return F.get(F.split(uri, "/", 4), 3)


def metadata_value(metadata: Column, key: str) -> Column:
    """Return the value for a metadata key, or null if the key is missing or duplicated."""
    entries = _filter_entries(metadata, key)
    return F.when(F.array_size(entries) == 1, F.get(entries, 0)["value"])


def post_columns(metadata: Column) -> list[Column]:
    """Extract the ``POST_METADATA`` columns as raw strings."""
    return [
        metadata_value(metadata, key).alias(column)
        for column, key in POST_METADATA.items()
    ]


def has_valid_post_metadata(metadata: Column) -> Column:
    """Check whether every metadata key in ``POST_METADATA`` occurs exactly once. Never null."""
    return reduce(operator.and_, (count == 1 for count in _post_name_counts(metadata)))


def has_duplicate_post_metadata(metadata: Column) -> Column:
    """Check whether any metadata key in ``POST_METADATA`` is duplicated. Never null."""
    return reduce(operator.or_, (count > 1 for count in _post_name_counts(metadata)))


def length_or_zero(values: Column) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(values), F.lit(0))


def _filter_entries(metadata: Column, key: str) -> Column:
    return F.filter(metadata, lambda entry: entry["name"] == key)


def _post_name_counts(metadata: Column) -> list[Column]:
    return [
        length_or_zero(_filter_entries(metadata, key)) for key in POST_METADATA.values()
    ]
