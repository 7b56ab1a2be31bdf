"""Shuffle billions of small records as a few compressed blocks.

The overhead of a Spark row exceeds the 12 bytes needed for an n-gram and its position, so each task
groups its records by shard and serializes each group into one row, a shuffle block. Shards are sized
to fit in a Python worker, so a large corpus has millions. At that scale, a multi-hop shuffle keeps
the blocks large, and each task processes many shards sequentially to keep the partition count low.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.llm.arrays import find_runs, mix_hash64

# `kind` distinguishes the record types that share a shuffle. `parcel` is the compressed payload.
SHUFFLE_BLOCK_SCHEMA = "shard int, kind int, parcel binary"

FAN_OUT = 1024
MAX_PARTITIONS = 20_000

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def shard_count(spark: SparkSession, size: int, size_per_shard: int) -> int:
    """Return the shard count needed for `size_per_shard`, at least the shuffle partition count."""
    return max(math.ceil(size / size_per_shard), shuffle_partitions(spark))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def per_shard(
    rows: DataFrame, shards: int, work: BatchTransform, schema: str, *order: str
) -> DataFrame:
    """Apply `work` to the batches of each non-empty `shard`, sorted by the `order` columns."""
    num_partitions = min(
        shards, max(MAX_PARTITIONS, shuffle_partitions(rows.sparkSession))
    )
    rows = rows.repartitionById(num_partitions, F.col("shard") % num_partitions)
    if order or shards > num_partitions:
        rows = rows.sortWithinPartitions("shard", *order)
    return rows.mapInArrow(partial(_map_shard_groups, work), schema)


def shuffle_and_map(
    blocks_df: DataFrame, shards: int, work: BatchTransform, schema: str, *order: str
) -> DataFrame:
    """Shuffle blocks from `partition_records` to their final shards and apply `work` per shard."""
    span = _first_hop_span(shards)
    while span > 1:
        # Any shard in a block's span can repartition it for the next hop, so salt the shard id.
        num_salts = F.least(F.lit(span), shards - F.col("shard"))
        salted_df = blocks_df.withColumn(
            "shard", F.col("shard") + F.pmod(F.hash("parcel"), num_salts)
        )
        span //= FAN_OUT
        blocks_df = per_shard(
            salted_df,
            shards,
            partial(_repartition_payloads, shards, span),
            SHUFFLE_BLOCK_SCHEMA,
        )
    return per_shard(blocks_df, shards, work, schema, *order)


def _map_shard_groups(
    work: BatchTransform, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(start, length)
        for batch in batches
        for start, length in zip(*find_runs(batch["shard"].to_numpy()))
    )
    for _, shard_batches in groupby(
        slices, lambda batch_slice: batch_slice["shard"][0].as_py()
    ):
        yield from work(shard_batches)


def _first_hop_span(shards: int) -> int:
    """Return the number of destination shards that one block covers on the first hop."""
    span = 1
    while span * FAN_OUT < shards:
        span *= FAN_OUT
    return span


def _repartition_payloads(
    shards: int, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for kind, payloads in group_payloads_by_kind(batches).items():
        dtype = np.dtype([("key", "u8"), ("rest", f"V{payloads[0][0] - 8}")])
        yield partition_records(
            deserialize_records(payloads, dtype), shards, kind, span
        )


def group_payloads_by_kind(batches: Iterable[pa.RecordBatch]) -> dict[int, list[bytes]]:
    payloads_by_kind = defaultdict(list)
    for batch in batches:
        for kind, payload in zip(
            batch["kind"].to_pylist(), batch["parcel"].to_pylist()
        ):
            payloads_by_kind[kind].append(payload)
    return payloads_by_kind


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definition, which may not be installed on executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def records(dtype: np.dtype, **columns: np.ndarray) -> np.ndarray:
    """Build a structured array from the given columns, filling omitted fields with zeros."""
    result = np.zeros(len(next(iter(columns.values()))), dtype)
    for name, column in columns.items():
        result[name] = column
    return result


def serialize_records(rows: np.ndarray) -> bytes:
    """Encode the record size, then the records by byte plane so similar numbers compress well."""
    byte_planes = np.ascontiguousarray(rows).view(np.uint8).reshape(-1, rows.itemsize).T
    return bytes([rows.itemsize]) + zstandard.compress(
        np.ascontiguousarray(byte_planes).reshape(-1), 1
    )


def deserialize_records(payloads: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Decode the payloads and concatenate their records into one structured array."""
    chunks = [np.empty((0, dtype.itemsize), np.uint8)]
    for payload in payloads:
        byte_planes = np.frombuffer(
            zstandard.decompress(memoryview(payload)[1:]), np.uint8
        )
        chunks.append(np.ascontiguousarray(byte_planes.reshape(dtype.itemsize, -1).T))
    return np.concatenate(chunks).reshape(-1).view(dtype)


def partition_records(
    rows: np.ndarray, shards: int, kind: int = 0, span: int | None = None
) -> pa.RecordBatch:
    """Hash-partition records by their first field (64 bits) into `SHUFFLE_BLOCK_SCHEMA` rows."""
    span = span or _first_hop_span(shards)
    shard_ids = (
        ((mix_hash64(rows[rows.dtype.names[0]]) >> 32) * shards >> 32) // span * span
    )
    shard_ids = shard_ids.astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    shard_ids, rows = shard_ids[order], rows.take(order)
    starts, lengths = find_runs(shard_ids)
    payloads = [
        serialize_records(rows[start : start + length])
        for start, length in zip(starts, lengths)
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[starts].astype(np.int32),
            "kind": np.full(len(starts), kind, np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def sum_by_key(rows: np.ndarray) -> np.ndarray:
    """Group records by the first field and sum the other fields. The result is sorted by key."""
    if not len(rows):
        return rows
    key, *measures = rows.dtype.names
    rows = rows.take(np.argsort(np.ascontiguousarray(rows[key])))
    starts, _ = find_runs(rows[key])
    sums = {name: np.add.reduceat(rows[name], starts) for name in measures}
    return records(rows.dtype, **{key: rows[key][starts]}, **sums)


def sum_payloads_by_key(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype, backlog: int = 1 << 19
) -> np.ndarray:
    """Apply `sum_by_key` to a shard incrementally, so memory scales with the distinct key count."""
    chunks, num_pending = [np.empty(0, dtype)], 0
    for batch in batches:
        for payload in batch["parcel"].to_pylist():
            chunks.append(deserialize_records([payload], dtype))
            num_pending += len(chunks[-1])
            if num_pending > max(backlog, len(chunks[0])):
                chunks = [sum_by_key(np.concatenate(chunks))]
                num_pending = 0
    return sum_by_key(np.concatenate(chunks))
