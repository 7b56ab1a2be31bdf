"""Tests for word splitting, spans, shuffle blocks, row IDs and intermediate tables."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from askledger.llm import shards
from askledger.llm.arrays import merge_spans, window_hashes, window_minima
from askledger.llm.frames import with_row_ids, with_prefix_sums
from askledger.llm.shards import (
    SHUFFLE_BLOCK_SCHEMA,
    partition_records,
    shuffle_and_map,
    records,
    sum_payloads_by_key,
    deserialize_records,
)
from askledger.llm.staging import run_stages, stored, temporary_store
from askledger.llm.texts import Texts, Words, iter_blocks
from askledger.sources.scratch import get_shared_dir
from tests.llm.corpus import create_documents_df, collect_rows

PAIR_DTYPE = np.dtype([("key", "i8"), ("n", "i4")])


def get_input_files(df):
    return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]


@given(st.lists(st.none() | st.text("ab é\t\n\0\xa0", max_size=40), max_size=8))
def test_words_match_bytes_split_and_are_hashed_by_content(texts):
    words = Words(Texts.of(pa.array(["sliced off", *texts], pa.string())[1:]))
    expected = [(text or "").encode().split() for text in texts]
    actual = words.as_texts().to_list()
    assert actual == [word for text in expected for word in text]
    assert words.counts.tolist() == [len(text) for text in expected]
    hashes = words.hashes().tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


def test_long_word_hash_depends_on_every_byte_and_its_position():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(Words(Texts.of(pa.array(variants))).hashes())) == 100


@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 9))
def test_sliding_window_minima_and_hashes_match_window_contents(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    array = np.array(values, np.uint64)
    assert window_minima(array, width).tolist() == [min(window) for window in windows]
    hashes = window_hashes(array, width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([8, 0, 1, 5]), np.array([9, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 8], [7, 9])


def test_iter_blocks_preserves_rows_without_splitting_texts():
    batch = pa.record_batch({"text": ["x" * 30, None, "y" * 4, "z" * 4, "", "w" * 4]})
    blocks = list(iter_blocks([batch], 8))
    assert len(blocks) > 1 and pa.concat_batches(blocks) == batch


@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(0, 99)), max_size=60))
def test_partitioning_colocates_keys_and_preserves_records(pairs):
    keys, counts = np.array(pairs, np.int64).reshape(-1, 2).T
    partitioned = partition_records(records(PAIR_DTYPE, key=keys, n=counts), 300)
    groups = [
        deserialize_records([block], PAIR_DTYPE).tolist()
        for block in partitioned["parcel"].to_pylist()
    ]
    assert sorted(pair for group in groups for pair in group) == sorted(pairs)
    assert sum(len({key for key, _ in group}) for group in groups) == len(set(keys))
    totals = Counter()
    for key, count in pairs * 2:
        totals[key] += count
    assert sum_payloads_by_key(
        [partitioned, partitioned], PAIR_DTYPE, backlog=3
    ).tolist() == sorted(totals.items())


def test_multi_stage_shuffle_with_more_shards_than_partitions(spark, monkeypatch):
    monkeypatch.setattr(shards, "FAN_OUT", 3)
    monkeypatch.setattr(shards, "MAX_PARTITIONS", 2)

    def partition_batches(batches):
        for batch in batches:
            yield partition_records(
                records(PAIR_DTYPE, key=batch["id"].to_numpy() % 200 - 100, n=1), 20
            )

    def aggregate_shard(batches):
        sums = sum_payloads_by_key(batches, PAIR_DTYPE)
        yield pa.record_batch(
            {"keys": [sums["key"].tolist()], "least": [int(sums["n"].min())]}
        )

    blocks_df = spark.range(0, 1000, 1, 2).mapInArrow(
        partition_batches, SHUFFLE_BLOCK_SCHEMA
    )
    rows = shuffle_and_map(
        blocks_df, 20, aggregate_shard, "keys array<bigint>, least bigint"
    ).collect()
    assert (
        blocks_df.count() == 6
        and len(rows) == 20
        and {row.least for row in rows} == {5}
    )
    assert sorted(key for row in rows for key in row["keys"]) == list(range(-100, 100))


def test_row_ids_are_unique_and_ordered_by_doc_id(spark):
    rows = collect_rows(
        with_row_ids(
            create_documents_df(spark, list("abbcd"), [7, 3, 3, None, -1])
        ).orderBy("row_id")
    )
    assert [row["text"] for row in rows] == [b"d", b"b", b"b", b"a", b"c"]
    assert len({row["row_id"] for row in rows}) == 5


def test_prefix_sums_span_range_partitions(spark):
    sums_df = with_prefix_sums(
        spark.range(100), ["id"], {"before": F.col("id")}, stored
    )
    assert sorted(map(tuple, sums_df.collect())) == [
        (n, sum(range(n))) for n in range(100)
    ]


def test_temporary_tables_use_shared_dir_and_are_deleted_on_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(Exception, match="on purpose"), temporary_store(
        spark
    ) as materialize:
        files = get_input_files(materialize(spark.range(3)))
        materialize(
            spark.range(1).select(F.raise_error("on purpose").cast("int").alias("n"))
        )
    shared_dir = get_shared_dir(spark).uri().removeprefix("file:")
    assert files and all(
        file.is_relative_to(shared_dir) and not file.exists() for file in files
    )
    assert spark.conf.getAll == original_conf


def test_run_stages_deletes_intermediate_tables(spark):
    input_files = []

    def double_ids(df):
        input_files.extend(get_input_files(df))
        return df.select((F.col("id") * 2).alias("id"))

    assert sorted(run_stages(spark.range(3), [double_ids] * 3).collect()) == [
        (0,),
        (8,),
        (16,),
    ]
    assert input_files and not any(file.exists() for file in input_files)
