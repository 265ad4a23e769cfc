import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barhouse.llm import exact_duplicates
from barhouse.llm.exact_duplicates import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.llm.corpus import create_dataframe, get_executed_plan, with_clashing_columns


@pytest.mark.parametrize(
    ("keep", "pick", "fan_in", "lanes"),
    [("smallest", min, 2, 5), ("largest", max, 8, None)],
)
def test_duplicate_groups_match_brute_force(spark, keep, pick, fan_in, lanes):
    rng = random.Random(1)
    long_text = "long " * 100_000
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "é",
        "é",
        long_text,
        long_text,
        long_text + "!",
        *["hot"] * 200,
    ]
    texts += [f"text {rng.randrange(150)}" for _ in range(400)]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -50),
        (-(2**63), "hot"),
        (2**63 - 1, "hot"),
        (None, "hot"),
        (None, "alone"),
    ]
    rows += rows[:3]
    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = pick((n for n in group_ids if n is not None), default=None)
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    actual_df = find_exact_duplicates(
        with_clashing_columns(create_dataframe(spark, rows)), keep, fan_in, lanes
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_merge_shuffles_once_per_round_and_partitions_output_by_digest_range(spark):
    runs_df = spark.range(4000).selectExpr(
        "int(id % 8) AS lane",
        "unhex(sha2(string(id div 8), 256)) AS digest",
        "1 AS length",
        "1 AS checksum",
        "struct(id) AS winner",
        "1 AS group_size",
    )
    merged_df = merge_runs(runs_df, lanes=8, fan_in=2)
    assert get_executed_plan(merged_df).count(
        "Exchange"
    ) == 3 and "HashAggregate" not in get_executed_plan(merged_df)
    merged_rows = merged_df.collect()
    assert len(merged_rows) == 500 and all(
        row.group_size == 8 and row.lane == row.digest[0] // 32 for row in merged_rows
    )


def test_hash_collisions_never_silently_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: F.lit("00" * 32))
    docs = create_dataframe(spark, [(1, "one"), (2, "two")])
    assert [row.kept for row in find_exact_duplicates(docs).collect()] == [True, True]
    monkeypatch.setattr(
        exact_duplicates,
        "_witnesses",
        lambda: [F.lit(3).alias("length"), F.lit(0).alias("checksum")],
    )
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(docs)


def test_deduplication_preserves_input_columns_and_handles_empty_input(spark):
    docs = with_clashing_columns(
        create_dataframe(spark, [(2, "a"), (1, "a"), (3, "b")])
    )
    assert drop_exact_duplicates(docs).collect() == docs.filter("doc_id != 2").collect()
    assert find_exact_duplicates(create_dataframe(spark, [])).count() == 0


def test_deduplication_keeps_distinct_texts_sharing_id_with_duplicate(spark):
    expected = [(1, "copied"), (2, "its own"), (None, "unnamed"), (3, None)]
    docs = create_dataframe(
        spark, [*expected, (2, "copied"), (None, "copied"), (4, ""), (5, None)]
    )
    assert list(map(tuple, drop_exact_duplicates(docs).collect())) == expected
