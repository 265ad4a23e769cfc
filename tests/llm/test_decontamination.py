import random

import numpy as np
import pytest

from barhouse.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    flag_documents,
)
from barhouse.llm.walk_index import Embedding, calibrate_repetitions
from barhouse.llm.words import deterministic_random
from tests.llm.corpus import (
    ITEM_SCHEMA,
    edit_distance,
    apply_random_edits,
    create_dataframe,
    generate_text,
    generate_words,
    with_clashing_columns,
)


def test_embedding_maps_small_edit_distance_to_small_hamming_distance():
    original = deterministic_random(200, 1)
    embedding = Embedding(200, 64, seed=0)

    def embed(symbols: np.ndarray) -> np.ndarray:
        ((_, positions),) = embedding.walk(symbols, np.array([0]))
        assert set(np.diff(positions, axis=0).ravel()) == {0, 1}
        return symbols[positions]

    assert (embed(original) != embed(np.delete(original, 3))).mean() < 0.3
    assert (embed(original) != embed(deterministic_random(200, 2))).all()


def test_repetitions_increase_with_recall_and_edit_rate():
    windows = [deterministic_random(size, size) for size in range(15, 60)]
    baseline = calibrate_repetitions(0.99, windows, 0.2, 0)
    assert (
        1
        == calibrate_repetitions(0.99, windows, 0, 0)
        < calibrate_repetitions(0.99, windows, 0.1, 0)
        < baseline
    )
    assert calibrate_repetitions(0.8, windows, 0.2, 0) < baseline


def test_leaks_match_brute_force(spark):
    rng = random.Random(1)
    items = [
        generate_words(rng, size) for size in [1, 2, 4, 150, 300, *range(10, 64, 2)]
    ]
    items[0] = ["solitary"]
    injected_docs = []
    for n in range(480):
        item = items[n % len(items)]
        edits = [0, len(item) // 5, len(item) // 5, len(item) // 5, len(item) // 3][
            n % 5
        ]
        injected_docs.append(
            generate_words(rng, rng.choice([0, 20]))
            + apply_random_edits(rng, item, edits)
            + generate_words(rng, n % 3 * 9)
        )
    docs = create_dataframe(
        spark,
        enumerate(
            [
                *map(" ".join, injected_docs),
                *(generate_text(rng, 200) for _ in range(50)),
            ]
        ),
    )
    benchmark = create_dataframe(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    leaks = find_leaks(docs, benchmark, LeakSettings(slice_bytes=6000)).collect()
    for leak in leaks:
        assert (
            edit_distance(
                items[leak.item_id],
                injected_docs[leak.doc_id][leak.first_word : leak.end_word],
            )
            == leak.edits
        )
    distances = [
        (n, n % len(items), edit_distance(items[n % len(items)], words, True))
        for n, words in enumerate(injected_docs)
    ]
    expected = {
        (n, item_id, edits)
        for n, item_id, edits in distances
        if edits <= len(items[item_id]) // 5
    }
    actual = {(leak.doc_id, leak.item_id, leak.edits) for leak in leaks}
    assert {leak for leak in expected if leak[2] == 0} <= actual <= expected
    assert len(actual) >= 0.99 * len(expected) and len(expected) < 420


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    item = generate_text(rng, 30)
    long_text = generate_text(rng, 40_000)
    halves = " ".join(item.split()[:15]), " ".join(item.split()[15:])
    clean_rows = [(1, None), (2, ""), (3, halves[0]), (4, halves[1])]
    rows = [
        *clean_rows,
        (5, f"{long_text} {item.upper()}"),
        (6, f"{item} {item}"),
        (7, item),
        (7, item),
        (None, item),
    ]
    docs = with_clashing_columns(create_dataframe(spark, rows)).coalesce(1)
    benchmark = with_clashing_columns(
        create_dataframe(
            spark, [(1, None), (2, ""), (3, "..."), (None, item)], ITEM_SCHEMA
        )
    )
    flagged = flag_documents(docs, benchmark).collect()
    assert len(flagged) == len(rows) and all(
        row.contaminated == bool(row.leaks) for row in flagged
    )
    leak_starts = {
        row.doc_id: [leak.first_word for leak in row.leaks] for row in flagged
    }
    assert leak_starts == {
        1: [],
        2: [],
        3: [],
        4: [],
        5: [40_000],
        6: [0, 30],
        7: [0],
        None: [0],
    }
    assert (
        drop_contaminated(docs, benchmark).collect()
        == docs.filter("doc_id < 5").collect()
    )


def test_clean_text_sharing_id_with_contaminated_text_is_not_flagged(spark):
    rng = random.Random(3)
    item = generate_text(rng, 30)
    clean_rows = [
        (1, generate_text(rng, 40)),
        (1, None),
        (None, generate_text(rng, 40)),
    ]
    docs = create_dataframe(spark, [*clean_rows, (1, item), (None, item)]).coalesce(1)
    benchmark = create_dataframe(spark, [(9, item)], ITEM_SCHEMA)
    assert [row.contaminated for row in flag_documents(docs, benchmark).collect()] == [
        False
    ] * 3 + [True] * 2
    assert list(map(tuple, drop_contaminated(docs, benchmark).collect())) == clean_rows


def test_empty_input_returns_no_leaks(spark):
    assert (
        find_leaks(
            create_dataframe(spark, []),
            create_dataframe(spark, [(1, "an item")], ITEM_SCHEMA),
        ).count()
        == 0
    )
    assert (
        find_leaks(
            create_dataframe(spark, [(1, "a text")]),
            create_dataframe(spark, [], ITEM_SCHEMA),
        ).count()
        == 0
    )
    assert (
        find_leaks(
            create_dataframe(spark, [(1, "")]),
            create_dataframe(spark, [(1, "an item")], ITEM_SCHEMA),
        ).count()
        == 0
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        LeakSettings(edit_share=0.5)
