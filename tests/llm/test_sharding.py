import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from millrace.frames import create_local_df
from millrace.llm.queries import shard_manifest
from millrace.llm.sharding import assign_shards, write_shards
from tests.llm.support import read_stored_rows, with_conflicting_columns
from tests.support import row_multiset, collect_rows


def shard_rows(spark, rows, n_shards, **options):
    df = with_conflicting_columns(
        create_local_df(spark, rows, "id int, family int, bytes int")
    )
    columns = dict(size=F.col("bytes"), group=F.col("family"), order=F.col("id"))
    return assign_shards(
        df.withColumn("shard", F.lit("old")), n_shards, **columns, **options
    )


def optimal_max_shard_size(sizes, n_shards):
    @cache
    def solve(start, shards_left):
        if shards_left == 1:
            return sum(sizes[start:])
        splits = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:split]), solve(split, shards_left - 1))
            for split in splits
        )

    return solve(0, n_shards)


def loads(sharded_df):
    return dict(collect_rows(sharded_df.groupBy("shard").sum("bytes")))


@pytest.mark.parametrize("n_shards, groups_per_page", [(1, 256), (7, 2), (16, 256)])
def test_contiguous_partitioning_minimizes_max_shard_size(
    spark, n_shards, groups_per_page
):
    rng = random.Random(n_shards)
    rows = [(n, rng.randrange(120), rng.randint(1, 90)) for n in range(300)]
    sizes = [sum(size for _, key, size in rows if key == group) for group in range(120)]

    result = shard_rows(spark, rows, n_shards, groups_per_page=groups_per_page)

    assert max(loads(result).values()) == optimal_max_shard_size(sizes, n_shards)
    assignments = sorted(collect_rows(result.select("family", "id", "shard", "slot")))
    counts = Counter(shard for *_, shard, _ in assignments)
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    assert [row[2:] for row in assignments] == expected_slots
    assert len({(group, shard) for group, _, shard, _ in assignments}) == sum(
        map(bool, sizes)
    )


def test_skewed_group_gets_own_shard_and_others_stay_balanced(spark):
    rows = [(n, n, 10) for n in range(200)] + [(n, 100, 10) for n in range(200, 300)]

    assert sorted(loads(shard_rows(spark, rows, 5)).values()) == [
        490,
        500,
        500,
        500,
        1010,
    ]


def test_assigns_slots_to_nulls_and_duplicates_and_preserves_columns(spark, tmp_path):
    rows = [(None, None, None), (1, None, -5), (2, 7, 3), (2, 7, 3)]

    result = shard_rows(spark, rows, 4)

    expected = [(None, 0, 0), (1, 0, 1), (2, 1, 0), (2, 1, 1)]
    assert row_multiset(result.select("id", "shard", "slot")) == Counter(expected)
    assert set(collect_rows(result.select("size", "key", "row"))) == {("extra",) * 3}
    write_shards(result, str(tmp_path / "shards"))
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(result.columns)
    ) == row_multiset(result)


def test_manifest_covers_all_documents(spark, larger_corpus):
    texts = dict(read_stored_rows(larger_corpus, "documents", "doc_id", "text"))

    manifest = shard_manifest(spark, larger_corpus).collect()

    shards_by_text = defaultdict(set)
    sizes = Counter()
    for row in manifest:
        content = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        shards_by_text[content].add(row.shard)
        sizes[row.shard] += row.size
    assert sorted(row.doc_id for row in manifest) == sorted(texts)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert sorted(sizes) == list(range(40))
    assert max(sizes.values()) <= 1.1 * sizes.total() / 40
