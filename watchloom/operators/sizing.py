"""DataFrame size estimation for broadcast and repartitioning decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Below this many compressed bytes per core, a Parquet scan has fewer row groups than the cluster has cores.
_SCAN_BYTES_PER_CORE = 4 << 20
# Minimum input size that justifies a separate task.
_TASK_BYTES = 512 << 10
# Per-row overhead of a broadcast join's hash table: up to four 16-byte entries.
_HASHED_ROW_BYTES = 64
# Fixed size of each field in a row, excluding variable-length data, which is padded to a multiple of this size.
_SLOT_BYTES = 8
# Dictionary encoding stores a repeated value of these types only once on disk, regardless of its length.
_VARIABLE_LENGTH_TYPES = StringType | BinaryType | ArrayType | MapType | StructType


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For file-backed DataFrames, it is based on file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame, on: str | list[str]) -> bool:
    """Return whether ``df`` fits the session's broadcast threshold, assuming its join keys are mostly unique.

    The optimizer's estimate counts compressed bytes, and a few megabytes can hold millions of rows, or gigabytes of
    repeated vectors or text. When the estimate is inconclusive, the size of the join's hash table is computed from the
    data. The hash table stores every key twice and, for narrow rows, is several times larger than the rows themselves.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size = estimated_bytes(df)
    if size > threshold:
        return False
    has_variable_length = any(
        isinstance(field.dataType, _VARIABLE_LENGTH_TYPES) for field in df.schema
    )
    if size * _HASHED_ROW_BYTES <= threshold and not has_variable_length:
        return True
    key_schema = df.select(on).schema
    row_bytes = _bytes_in_memory(F.struct("*"), df.schema) + _bytes_in_memory(
        F.struct(*key_schema.names), key_schema
    )
    return (
        df.agg(F.zeroifnull(F.sum(row_bytes + _HASHED_ROW_BYTES))).first()[0]
        <= threshold
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work. Large inputs are never shuffled."""
    if df.isStreaming:
        return df
    size = estimated_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size // _TASK_BYTES)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 1 and size < cores * _SCAN_BYTES_PER_CORE
        else df
    )


def _bytes_in_memory(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size. Structs add a slot for the null bitmap; arrays also add one for the length."""
    slot_bytes = F.lit(_SLOT_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        length = F.zeroifnull(F.octet_length(value))
        return slot_bytes + length + F.pmod(-length, slot_bytes)
    if isinstance(data_type, StructType):
        return sum(
            (
                _bytes_in_memory(value[field.name], field.dataType)
                for field in data_type
            ),
            2 * slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            3 * slot_bytes,
            lambda acc, x: acc + _bytes_in_memory(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _bytes_in_memory(F.map_entries(value), ArrayType(entry_type))
    return slot_bytes
