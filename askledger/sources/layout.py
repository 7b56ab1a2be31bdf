"""Partition log entries into evenly sized files, each holding one day and mostly one log.

Each day's entries are ordered by log family and split into equal ranges. A low-volume day produces
one file, and a view over a high-volume day can skip other logs' files using Parquet footer
statistics. The entry key determines the file, so all deliveries of an entry are co-located and can
be deduplicated without another shuffle.
"""

import json
import math
from collections import Counter
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from askledger.functions.ratios import total
from askledger.functions.times import EPOCH, utc_date
from askledger.schemas import ENTRY_KEY_COLUMNS, LOG_DATE_COLUMN

# Row count and uncompressed payload size are additive: a file at half of each limit is full. One
# task sorts each file, so these limits bound its memory. All variable-width columns count as payload.
ROWS_PER_FILE = 1_000_000
PAYLOAD_BYTES_PER_FILE = 256 << 20

# Identifies a file within a day. In a `FilePlan` this is the task ID.
FILE_INDEX_COLUMN = "file_in_day"

# Low-volume days share a task while their combined size is at most this fraction of a file.
_SHARED_LOAD = 0.5

_VARIABLE_WIDTH_TYPES = (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)
_NUM_HASH_BUCKETS = 256


class FilePlan:
    """The number of output files for each day of entries, and the task that writes each file.

    `files` overrides the file count for specific days; the rest are estimated from row count and
    payload size. Tasks are assigned explicitly, because hash partitioning would give some tasks
    several full files. The driver collects at most 64 size estimates per day, plus one per full file.
    """

    # The columns added by `arrange`, which together identify an output file.
    columns = (LOG_DATE_COLUMN, FILE_INDEX_COLUMN)

    def __init__(
        self, entries: DataFrame, files: Mapping[date, int] | None = None
    ) -> None:
        oversized_bucket = F.when(F.col("load") > 1, F.struct("slot", "load"))
        family_loads = sorted(
            entries.groupBy(
                utc_date("timestamp").alias("day"),
                _log_family_id().alias("kind"),
                _hash_bucket(),
            )
            .agg(_estimate_file_count(entries).alias("load"))
            .where(F.col("day").isNotNull())
            .groupBy("day", "kind")
            .agg(F.sum("load"), F.collect_list(oversized_bucket))
            .collect()
        )
        daily_loads = Counter()
        for day, _, load, _ in family_loads:
            daily_loads[day] += load
        self.days = list(daily_loads)
        self._hot_slots = [
            f"{day} {family_id} {bucket}"
            for day, family_id, load, buckets in family_loads
            for bucket, bucket_load in buckets
            if bucket_load > 1 + 2 * load / _NUM_HASH_BUCKETS
        ]
        self.has_hot_identity = bool(self._hot_slots)
        file_counts = {day: math.ceil(load) for day, load in daily_loads.items()}
        file_counts.update(files or {})
        parallelism = entries.sparkSession.sparkContext.defaultParallelism
        self._first_tasks, self._tasks = _assign_tasks(
            daily_loads, file_counts, parallelism
        )
        self._runs, cumulative_loads = {}, Counter()
        for day, family_id, load, _ in family_loads:
            if file_counts[day] > 1:
                scale = file_counts[day] / daily_loads[day]
                self._runs[f"{day} {family_id}"] = (
                    cumulative_loads[day] * scale,
                    load * scale,
                )
                cumulative_loads[day] += load

    def may_be_hot(self) -> Column:
        """Match all rows of hot keys (more duplicates than fit in a file), with few false positives."""
        return F.concat_ws(
            " ", utc_date("timestamp"), _log_family_id(), _hash_bucket()
        ).isin(self._hot_slots)

    def arrange(self, entries: DataFrame, *secondary_sort: Column | str) -> DataFrame:
        """Repartition entries by output file, sorting each by entry key and then `secondary_sort`."""
        entries = entries.withColumn(LOG_DATE_COLUMN, utc_date("timestamp"))
        first_tasks = [
            {"day": (day - EPOCH.date()).days, "task": n}
            for day, n in self._first_tasks
        ]
        first_tasks = F.from_json(
            F.lit(json.dumps(first_tasks)), "array<struct<day: int, task: int>>"
        )
        task_id = F.nvl(
            F.try_element_at(
                F.map_from_entries(first_tasks), F.unix_date(LOG_DATE_COLUMN)
            ),
            F.lit(0),
        )
        if self._runs:
            file_ranges = F.from_json(
                F.lit(json.dumps(self._runs)), "map<string, array<double>>"
            )
            file_range = F.try_element_at(
                file_ranges, F.concat_ws(" ", LOG_DATE_COLUMN, _log_family_id())
            )
            task_id += F.nvl(
                F.floor(file_range[0] + file_range[1] * _key_hash_fraction()), F.lit(0)
            )
        partitioned_df = entries.withColumn(
            FILE_INDEX_COLUMN, task_id.cast("int")
        ).repartitionById(self._tasks, FILE_INDEX_COLUMN)
        return partitioned_df.sortWithinPartitions(
            *self.columns, *ENTRY_KEY_COLUMNS, *secondary_sort
        )


def _assign_tasks(
    daily_loads: Mapping[date, float], files: Mapping[date, int], parallelism: int
) -> tuple[list[tuple[date, int]], int]:
    """Return each day's first task ID and the total task count. A day's files use consecutive IDs."""
    task_capacity = min(_SHARED_LOAD, sum(daily_loads.values()) / parallelism)
    first_tasks, num_tasks, free_capacity = [], 0, 0.0
    for day, load in daily_loads.items():
        if files[day] > 1 or load > free_capacity:
            num_tasks = num_tasks + files[day]
            free_capacity = task_capacity if files[day] == 1 else 0.0
        first_tasks.append((day, num_tasks - files[day]))
        free_capacity -= load
    return first_tasks, max(num_tasks, 1)


def _estimate_file_count(entries: DataFrame) -> Column:
    """Estimate a group's load: the fractional number of files its entries would fill."""
    column_names = [
        field.name
        for field in entries.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    payloads = [
        F.col("`" + name.replace("`", "``") + "`").cast("string")
        for name in column_names
    ]
    payload_bytes = sum(total(F.octet_length(payload)) for payload in payloads)
    return F.count("*") / ROWS_PER_FILE + payload_bytes / PAYLOAD_BYTES_PER_FILE


def _log_family_id() -> Column:
    """Hash the log name suffix, which all logs in a family share, to a small integer."""
    return F.expr("pmod(xxhash64(right(log_name, 10)), 64)")


def _key_hash_fraction() -> Column:
    """Hash the entry key to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*ENTRY_KEY_COLUMNS), 32) / 2**32


def _hash_bucket() -> Column:
    return F.floor(_key_hash_fraction() * _NUM_HASH_BUCKETS).alias("slot")
