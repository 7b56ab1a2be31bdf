"""Tests for Hilbert curve indexing and sharding."""

import random
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from askledger.llm import queries
from askledger.llm.hilbert import assign_shards, curve_index, text_size, write_shards
from tests.llm.corpus import (
    assert_input_columns_preserved,
    create_documents_df,
    collect_rows,
    with_conflicting_columns,
)


def collect_validated_shards(sharded_df):
    """Collect each shard's rows by slot, asserting that slots are contiguous and in curve order."""
    shards = defaultdict(list)
    rows = sorted(collect_rows(sharded_df), key=lambda row: (row["shard"], row["slot"]))
    for row in rows:
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    assert all(a["curve_index"] <= b["curve_index"] for a, b in pairwise(rows))
    return list(shards.values())


@pytest.mark.parametrize(
    ("axes", "bits"), [("x", 4), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_curve_visits_each_cell_once_in_unit_steps(spark, axes, bits):
    grid_df = spark.createDataFrame(
        list(product(range(1 << bits), repeat=len(axes))), list(axes)
    )
    cells = sorted(
        grid_df.select(
            curve_index([F.col(axis) for axis in axes], bits), *axes
        ).collect()
    )
    assert [cell[0] for cell in cells] == list(range(len(cells)))
    for previous, current in pairwise(cells):
        assert sum(abs(a - b) for a, b in zip(previous[1:], current[1:])) == 1


def test_written_shards_allow_data_skipping_on_either_column(spark, tmp_path):
    sizes, hosts = zip(
        *product([1.5**n for n in range(32)], [f"host{n:02}" for n in range(32)])
    )
    df = create_documents_df(spark, ["text"] * 1024, size=sizes, host=hosts)
    write_shards(assign_shards(df, ["size", "host"], 16), str(tmp_path / "shards"))
    shards = collect_validated_shards(spark.read.parquet(str(tmp_path / "shards")))
    assert len(shards) == 16
    for column in ("size", "host"):
        assert all(len({row[column] for row in shard}) == 8 for shard in shards)


def test_shard_sizes_are_balanced_with_skewed_keys(spark):
    rng = random.Random(1)
    texts = [None, "", *("é" * rng.randrange(200) for _ in range(600))]
    df = create_documents_df(
        spark, texts, source=rng.choices(["hot", "a", None], [8, 1, 1], k=602)
    )
    shards = collect_validated_shards(
        assign_shards(df, ["source"], 7, size=text_size())
    )
    sizes = [
        sum(len((row["text"] or "").encode()) + 1 for row in shard) for shard in shards
    ]
    assert len(sizes) == 7 and all(abs(size - sum(sizes) / 7) < 400 for size in sizes)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    df = create_documents_df(
        spark, [None, "same", "same", "x" * 10**6], [None, 1, 1, 2]
    )
    null_lang_df = with_conflicting_columns(
        df.withColumn("lang", F.lit(None).cast("string"))
    )
    shards = collect_validated_shards(assign_shards(null_lang_df, ["lang", "a.b"], 8))
    assert [len(shard) for shard in shards] == [1, 1, 1, 1]
    assert_input_columns_preserved(shards[0][0], "shard")
    assert assign_shards(create_documents_df(spark, []), ["doc_id"], 8).isEmpty()


def test_hilbert_shards_report_on_snapshot(spark, small_snapshot, stored_texts):
    shards = collect_validated_shards(queries.hilbert_shards(spark, small_snapshot))
    assert len(shards) == 8 and max(map(len, shards)) - min(map(len, shards)) <= 1
    sizes = sorted((row["doc_id"], row["size"]) for shard in shards for row in shard)
    assert sizes == [
        (doc_id, len(text.encode()) + 1) for doc_id, text in stored_texts.items()
    ]
