from collections import Counter
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barhouse.llm import definitions, queries
from tests.comparing import assert_same_rows
from tests.llm.corpus import PAGE_SCHEMA, SOURCED_DOCUMENT_SCHEMA, table


@pytest.fixture(scope="module")
def folder(snapshots, tmp_path_factory):
    """Return a directory with the smallest sample dataset plus nulls, duplicates and license phrases."""
    data_dir = tmp_path_factory.mktemp("corpus")
    phrases = "CC BY-NC cc by nc; under the MIT license_apache license version 2"
    extra_rows = {
        "documents": table(
            [
                (-1, None, None),
                (-2, "", "É"),
                (-3, phrases, None),
                (10**12, phrases, "z"),
            ],
            SOURCED_DOCUMENT_SCHEMA,
        ),
        "pages": table(
            [
                (-1,),
                (-2, "", ""),
                *((n, "u", "é" * (n % 2 + 49)) for n in range(900, 906)),
            ],
            PAGE_SCHEMA,
        ),
    }
    for name, rows in extra_rows.items():
        sample = pq.read_table(
            snapshots / "sf0.001" / f"{name}.parquet", columns=rows.column_names
        )
        pq.write_table(pa.concat_tables([sample, rows]), data_dir / f"{name}.parquet")
    return data_dir


def assert_matches_sql(actual: pa.Table, sql: str, data_dir) -> None:
    with duckdb.connect() as connection:
        for path in data_dir.iterdir():
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql)
        columns = expected.columns
        rows = expected.fetchall()
    assert actual.column_names[: len(columns)] == columns
    assert_same_rows(zip(*actual.select(columns).to_pydict().values()), rows)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.warc_round_trip, definitions.PAGE_RECORDS, id="records"),
        pytest.param(queries.exact_copies, definitions.EXACT_DUPLICATES, id="copies"),
        pytest.param(
            queries.license_scan, definitions.BASE_LICENSE_POSITIONS, id="licenses"
        ),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, str(folder)).toArrow(), sql, folder)


def test_mix_is_within_one_document_of_reference_sql_targets(spark, folder):
    mixed = queries.source_mix(spark, str(folder)).toArrow()
    assert_matches_sql(mixed, definitions.SOURCE_TARGETS, folder)
    max_doc_size = max(mixed["size"].to_pylist())
    for source in (
        mixed.group_by(["source", "target"]).aggregate([("taken", "sum")]).to_pylist()
    ):
        assert abs(source["taken_sum"] - source["target"]) <= max_doc_size


# 6% of the sample's held-out texts labelled toxic contain no abusive words, which caps the achievable recall.
@pytest.mark.parametrize(
    ("query", "label", "recall"),
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.92),
    ],
)
def test_classifier_meets_recall_and_specificity_on_held_out_fold(
    spark, snapshots, query, label, recall
):
    data_dir = str(snapshots / "sf0.1")
    scores = query(spark, data_dir).toArrow()
    assert (
        scores.column_names == ["doc_id", "held_out", "score", "predicted"]
        and len(scores) == 10_000
    )
    rows = scores.join(
        pq.read_table(f"{data_dir}/labels.parquet"), "doc_id", join_type="inner"
    ).to_pylist()
    confusion = Counter(
        (row[label], row["predicted"]) for row in rows if row["held_out"]
    )
    assert (
        confusion[1, 1] >= recall * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 0] >= 99 * confusion[0, 1]
    )
    training_ids = {
        row.doc_id for row in queries.training_labels(spark, data_dir).collect()
    }
    assert training_ids == {row["doc_id"] for row in rows if not row["held_out"]}
    assert training_ids == {
        row["doc_id"] for row in rows if crc32(str(row["doc_id"]).encode()) % 5
    }
