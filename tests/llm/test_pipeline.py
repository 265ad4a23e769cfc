import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from barhouse.llm.frames import materialize
from tests.llm.corpus import (
    ITEM_SCHEMA,
    LABEL_SCHEMA,
    SOURCED_DOCUMENT_SCHEMA,
    create_dataframe,
    generate_text,
    generate_words,
    table,
    with_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    item = generate_text(rng, 27)
    clean = {n: generate_text(rng, rng.randint(100, 300)) for n in range(120)} | {
        121: generate_text(rng, 5_000)
    }
    low_quality = {
        n: " $$$ ".join(generate_words(rng, rng.randint(50, 150)))
        for n in range(200, 240)
    } | {240: None, 241: ""}
    duplicates = {300: clean[0], 301: clean[1] + " Indeed."}
    contaminated = {400: f"{generate_text(rng, 99)} {item}"}
    rows = [
        (n, text, ["a", "b", None][n % 3])
        for n, text in (clean | low_quality | duplicates | contaminated).items()
    ]
    pq.write_table(
        table([(1, item), (None, None)], ITEM_SCHEMA), tmp_path / "benchmark.parquet"
    )
    pq.write_table(
        table([(n, int(n not in low_quality)) for n, *_ in rows], LABEL_SCHEMA),
        tmp_path / "labels.parquet",
    )

    docs = with_clashing_columns(
        create_dataframe(
            spark,
            [*rows, rows[5], (None, generate_text(rng, 150), "a")],
            SOURCED_DOCUMENT_SCHEMA,
        )
    ).coalesce(2)
    input_columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    assert set(ids_by_stage["quality"]) == {*clean, *duplicates, *contaminated, None}
    assert set(ids_by_stage["near_dedup"]) == {*clean, *contaminated, None}
    assert set(ids_by_stage["decontamination"]) == {*clean, None}
    assert all(ids_by_stage["mixing"][n] == 2 for n in clean if n % 3 == 0)
    assert any(ids_by_stage["mixing"][n] == 0 for n in clean if n % 3 == 1)
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"] and docs.columns == [
        *input_columns,
        "slot",
        "shard",
    ]


def test_empty_input_returns_empty_mix(spark, tmp_path):
    for name, schema in {
        "documents": SOURCED_DOCUMENT_SCHEMA,
        "labels": LABEL_SCHEMA,
        "benchmark": ITEM_SCHEMA,
    }.items():
        pq.write_table(table([], schema), tmp_path / f"{name}.parquet")
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (mixed_df.count(), mixed_df.columns) == (
        0,
        [*SOURCED_DOCUMENT_SCHEMA.names, "slot", "shard"],
    )
