"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there rather than cached, so losing an executor never repeats
expensive work such as model calls. Only directories created by this module are ever deleted. Rows
that are safe to recompute can instead be persisted to executor disks with `held`.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

from askledger.sources.files import Location, generate_run_scoped_name


def get_shared_dir(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if (
        not checkpoint_dir
        and sc.master != "local"
        and not sc.master.startswith("local[")
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Location(spark, checkpoint_dir or _create_local_temp_dir())


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="askledger-")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new shared directory that lasts for the lifetime of the application."""
    return get_shared_dir(spark).session_child(f"askledger-{purpose}").path


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary catalog database, and drop it along with its views on exit."""
    name = generate_run_scoped_name("askledger").replace("-", "_")
    with get_shared_dir(spark).temporary_child("askledger-database") as temp_dir:
        spark.sql(f"CREATE DATABASE {name} LOCATION ?", [temp_dir.uri()])
        try:
            yield name
        finally:
            spark.sql(f"DROP DATABASE {name} CASCADE")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch space and read them back, for reuse without recomputation."""
    return _materialize_to_parquet(
        rows, create_scratch_dir(rows.sparkSession, "staged")
    )


@contextmanager
def staging(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on exit. `reader` is the session that reads the rows back."""
    with get_shared_dir(rows.sparkSession).temporary_child(
        "askledger-staging"
    ) as temp_dir:
        yield _materialize_to_parquet(rows, temp_dir.path, reader)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist `rows` to executor disks, and unpersist them on exit.

    Unlike staged rows, the cache is reused by any query containing the same plan, such as a view.
    A DataFrame that is already persisted is left unchanged.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache up front, or concurrent stages would each compute the uncached rows.
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def in_parts(rows: DataFrame, number: Column) -> Iterator[Iterator[DataFrame]]:
    """Split `rows` in a single pass into one DataFrame per integer `number`, in ascending order."""
    spark = rows.sparkSession
    with get_shared_dir(spark).temporary_child("askledger-parts") as temp_dir:
        numbered_df = rows.withColumn("part", number)
        output_dir = temp_dir / "rows"
        numbered_df.hint("rebalance", "part").write.partitionBy("part").parquet(
            output_dir.path
        )
        partition_dirs = sorted(
            output_dir.names("part=*"), key=lambda name: int(name.removeprefix("part="))
        )
        yield (
            spark.read.schema(rows.schema).parquet(f"{output_dir.path}/{name}")
            for name in partition_dirs
        )


def _materialize_to_parquet(
    rows: DataFrame, scratch_dir: str, reader: SparkSession | None = None
) -> DataFrame:
    path = f"{scratch_dir}/rows"
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)
