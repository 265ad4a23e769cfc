import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barhouse.llm import frames, near_duplicates
from barhouse.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from barhouse.llm.weighted_minhash import WeightedSampler
from barhouse.llm.words import deterministic_random
from tests.llm.corpus import (
    apply_random_edits,
    create_dataframe,
    plain_words,
    generate_text,
    generate_words,
    with_clashing_columns,
)


def cluster_by_brute_force(texts: dict[int, str]) -> dict[int, int]:
    words_by_id = {n: tuple(plain_words(text)) for n, text in texts.items()}
    shingle_counts = {
        words: Counter(words[i : i + 5] for i in range(max(len(words) - 4, 1)))
        for words in words_by_id.values()
    }
    doc_frequency = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 1 + math.log((1 + len(shingle_counts)) / (1 + count))
        for shingle, count in doc_frequency.items()
    }
    weights = {
        n: {
            shingle: count * idf[shingle]
            for shingle, count in shingle_counts[words].items()
        }
        for n, words in words_by_id.items()
    }
    totals, clusters = {n: sum(vector.values()) for n, vector in weights.items()}, {
        n: n for n in texts
    }
    for a, b in combinations(texts, 2):
        overlap = sum(
            min(weights[a][key], weights[b][key])
            for key in weights[a].keys() & weights[b].keys()
        )
        if clusters[a] != clusters[b] and overlap >= 0.8 * (
            totals[a] + totals[b] - overlap
        ):
            min_id, max_id = sorted((clusters[a], clusters[b]))
            clusters = {
                n: min_id if cluster_id == max_id else cluster_id
                for n, cluster_id in clusters.items()
            }
    return clusters


def build_edge_case_corpus() -> dict[int, str]:
    """Build a corpus with near-threshold clusters, a long chain, a skewed group, templated pages and repetitive texts."""
    rng, texts = random.Random(1), []
    for _ in range(25):
        base = generate_words(rng, rng.randint(60, 200))
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 4))
            for _ in range(rng.randint(1, 5))
        ]
    chain_words = generate_words(rng, 400)
    frequent_doc = generate_words(rng, 150)
    template = generate_words(rng, 200)
    texts += [chain_words[start : start + 150] for start in range(0, 250, 8)]
    texts += [frequent_doc] * 60 + [
        apply_random_edits(rng, frequent_doc, rng.randint(1, 3)) for _ in range(60)
    ]
    snippets = [generate_words(rng, 10) for _ in range(8)]
    texts += [template + sum(rng.sample(snippets, 3), []) for _ in range(50)]
    texts += [["again"] * count for count in (20, 22, 40, 200)]
    rng.shuffle(texts)
    return {3 * n - 100: " ".join(words) for n, words in enumerate(texts)}


def test_minhash_match_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(1)
    elements = deterministic_random(700, 5)
    sampler = WeightedSampler(2000)
    weights = rng.uniform(0.5, 12, 700)
    for other_weights in (
        weights,
        2 * weights,
        weights * rng.uniform(0.7, 1.3, 700),
        np.where(np.arange(700) < 500, 1e-9, weights),
    ):
        match_rate = (
            sampler.sample(elements, weights)
            == sampler.sample(elements[::-1], other_weights[::-1])
        ).mean()
        assert match_rate == pytest.approx(
            np.minimum(weights, other_weights).sum()
            / np.maximum(weights, other_weights).sum(),
            abs=0.035,
        )


@pytest.mark.parametrize(
    "cramped",
    [False, True],
    ids=["as configured", "tiny buckets and tiles, no broadcast"],
)
def test_clusters_match_brute_force(spark, monkeypatch, cramped):
    texts = build_edge_case_corpus()
    settings = NearDuplicateSettings()
    if cramped:
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
        settings = NearDuplicateSettings(
            postings_per_bucket=700, shingles_per_block=2_000
        )
    expected = cluster_by_brute_force(texts)
    actual = find_near_duplicates(
        create_dataframe(spark, texts.items()).coalesce(2), settings
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert {row.doc_id for row in actual if row.kept} == set(expected.values())
    assert 50 < len(set(expected.values())) < len(texts) - 120


def test_large_near_threshold_group_avoids_all_pairs_comparison(spark, monkeypatch):
    # Synthetic variants of one text with random edits. Many share an edit by chance.
    rng = random.Random(3)
    original_compare = near_duplicates._compare
    pair_counts = []
    base = generate_words(rng, 150)
    deletions = [rng.sample(range(len(base)), n % 4) for n in range(600)]
    variants = [
        [word for i, word in enumerate(base) if i not in deleted_indices]
        for deleted_indices in deletions
    ]
    texts = {n: " ".join(words) for n, words in enumerate([*variants, base[:110]])}

    def compare_spy(groups, vectors, settings):
        pair_counts_df = groups.groupBy("group").agg(
            (F.count_if("probes") * F.count_if("is_probed")).alias("pairs")
        )
        pair_counts.extend(row.pairs for row in pair_counts_df.collect())
        return original_compare(groups, vectors, settings)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    actual = find_near_duplicates(
        create_dataframe(spark, texts.items()).coalesce(2)
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == cluster_by_brute_force(texts)
    assert 50 < sum(row.kept for row in actual) < len(texts) - 50
    assert sum(pair_counts) < 100 * len(texts)


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    long_text = generate_text(rng, 30_000)
    text = generate_text(rng, 200)
    expected = [
        (1, None),
        (3, "?!"),
        (4, "Two words"),
        (6, "two"),
        (7, long_text),
        (9, text),
        (9, text),
    ]
    expected += [
        (None, text),
        (10, text),
        (10, "another text"),
        (12, long_text[: len(long_text) // 2] + generate_text(rng, 15_000)),
    ]
    duplicates = [
        (2, ""),
        (5, "two WORDS."),
        (8, long_text + " The end."),
        (11, text + " More."),
        (11, text + " More."),
    ]
    docs = with_clashing_columns(
        create_dataframe(spark, expected + duplicates)
    ).coalesce(2)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_dataframe(spark, [])).count() == 0
