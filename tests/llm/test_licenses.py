import random

import pytest

from barhouse.llm.license_templates import LICENSE_NOTICES, Template
from barhouse.llm.licenses import scan_licenses
from tests.llm.corpus import (
    collect_by_id,
    edit_distance,
    apply_random_edits,
    create_dataframe,
    plain_words,
    generate_text,
    generate_words,
    with_clashing_columns,
)


def test_edited_notice_detection_matches_brute_force(spark):
    rng = random.Random(1)
    notices = [plain_words(notice.text) for notice in LICENSE_NOTICES]
    texts = [
        generate_words(rng, n % 3 * 5)
        + apply_random_edits(rng, notices[n % len(notices)], rng.randint(0, 6))
        + generate_words(rng, n % 2)
        for n in range(300)
    ]
    scan_results = collect_by_id(
        scan_licenses(
            create_dataframe(spark, enumerate(map(" ".join, texts))), LICENSE_NOTICES
        )
    )
    for doc_id, words in enumerate(texts):
        edit_rates = (
            edit_distance(notice, words, anywhere=True) / len(notice)
            for notice in notices
        )
        expected = [
            (template_id, 1 - rate)
            for template_id, rate in enumerate(edit_rates)
            if rate <= 0.15
        ]
        assert [
            (match.template, match.similarity) for match in scan_results[doc_id].matches
        ] == expected
    assert 100 < sum(bool(row.matches) for row in scan_results.values()) < 250


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "CC-BY-NC cc_by_nc, and CC BY"),
        (4, "NC under the MIT licence, or under the MİT license"),
        (
            5,
            generate_text(random.Random(2), 40_000)
            + " GNU General Public License, version 3",
        ),
        (6, "Under\nthe MIT License."),
        (6, "Under\nthe MIT License."),
        (6, "Not licensed at all"),
        (None, "All rights reserved"),
    ]
    scan_results = scan_licenses(
        with_clashing_columns(create_dataframe(spark, rows)).coalesce(1)
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            [(m.label, m.first_word, m.end_word) for m in row.matches],
        )
        for row in scan_results
    ]
    assert sorted(actual, key=str) == [
        (1, 0, []),
        (2, 0, []),
        (3, 9, [("cc-by-nc", 0, 3), ("cc-by-nc", 3, 6)]),
        (4, 10, []),
        (5, 40_006, [("gpl-3", 40_000, 40_006)]),
        (6, 4, [("mit", 0, 4)]),
        (6, 4, [("mit", 0, 4)]),
        (6, 4, []),
        (None, 3, [("all-rights-reserved", 0, 3)]),
    ]
    assert scan_licenses(create_dataframe(spark, [])).count() == 0


def test_rejects_template_too_short_for_allowed_edits(spark):
    with pytest.raises(ValueError, match="no 3 words"):
        scan_licenses(
            create_dataframe(spark, []),
            [Template("short", "five words with one edit", edit_share=0.2)],
        )
