"""Test shard assignment against a pure-Python cumulative sum."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rankcast.llm.sharding import assign_shards, document_size, write_shards
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    collect_as_dict,
    collect_sorted_rows,
)

ROWS = [
    *((doc_id, random_text(doc_id, doc_id % 50)) for doc_id in range(300)),
    *[(150, "tied")] * 150,
    *EDGE_CASE_ROWS,
]


def reference_shards(rows, n_shards):
    doc_sizes = sorted(
        (doc_id is not None, doc_id or 0, len((text or "").encode()) + 16)
        for doc_id, text in rows
    )
    total_size = sum(size for *_, size in doc_sizes)
    offset = 0
    rows_per_shard = Counter()
    for has_id, doc_id, size in doc_sizes:
        shard = (2 * offset + size) * n_shards // (2 * total_size)
        yield doc_id if has_id else None, size, offset, shard, rows_per_shard[shard]
        offset += size
        rows_per_shard[shard] += 1


@pytest.mark.parametrize(
    "rows, shards",
    [(ROWS, 40), (ROWS, 1), (EDGE_CASE_ROWS, 40), ([*ROWS, (7, "x" * 2_000_000)], 5)],
)
def test_assigns_shards_by_global_cumulative_size(spark, many_tasks, rows, shards):
    sharded_df = assign_shards(
        make_documents_df(spark, rows), shards, document_size(), ["doc_id"]
    )
    assert_scalable_plan(sharded_df)
    assert_same_rows(
        sharded_df.select("doc_id", "size", "offset", "shard", "slot").collect(),
        reference_shards(rows, shards),
    )


def test_written_shards_are_balanced_and_contain_all_rows(spark, tmp_path):
    write_shards(make_documents_df(spark, ROWS), str(tmp_path / "shards"), 6)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(collect_sorted_rows(written_df, "doc_id", "text"), ROWS)
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 6
    shard_sizes = collect_as_dict(
        written_df.groupBy("shard").agg(F.sum("size").alias("bytes")), "shard", "bytes"
    ).values()
    assert (
        max(abs(size - sum(shard_sizes) / 6) for size in shard_sizes)
        <= written_df.agg(F.max("size")).first()[0]
    )
