import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barhouse.llm.alignment import Match, find_matches, merge_ranges
from barhouse.llm.words import HashSet, Words, block_ranges, deterministic_random
from tests.llm.corpus import edit_distance, plain_words

deterministic_settings = settings(
    derandomize=True, database=None, deadline=None, max_examples=200
)
texts = st.lists(st.none() | st.text("abAB1 .\n_é語\0", max_size=40), max_size=6)


@deterministic_settings
@given(texts)
def test_tokenization_matches_regex_reference(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = list(map(plain_words, texts))
    flattened = sum(expected, [])
    assert words.strings().to_pylist() == flattened
    assert [
        [word.decode() for word in words.spelled(row)] for row in range(len(texts))
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(flattened)) == len(set(zip(hashes, flattened)))


@deterministic_settings
@given(texts)
def test_ngrams_do_not_cross_document_boundaries(texts):
    hashes, counts = Words(pa.array(texts, pa.string())).grams(3)
    expected = [
        list(zip(words, words[1:], words[2:])) for words in map(plain_words, texts)
    ]
    assert counts.tolist() == list(map(len, expected))
    assert len(set(hashes.tolist())) == len(
        set(zip(hashes.tolist(), sum(expected, []), strict=True))
    )


def test_lowercases_non_ascii_unless_ascii_case_only():
    assert Words(pa.array(["ÉTÉ"])).spelled(0) == ["été".encode()]
    assert Words(pa.array(["ÉTÉ"]), ascii_case_only=True).spelled(0) == ["ÉtÉ".encode()]


def test_blocks_cover_every_row_once_and_end_after_a_long_text():
    assert list(block_ranges(pa.array(["a", None, "b" * 50, "c", ""]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert list(block_ranges(pa.array([], pa.string()))) == []


def test_hash_set_membership_is_exact():
    members = deterministic_random(1000, 1)
    lookup_keys = np.concatenate([members, members ^ np.uint64(1)])
    assert (
        HashSet(members).holds(lookup_keys).tolist() == [True] * 1000 + [False] * 1000
    )
    assert not HashSet(members[:0]).holds(lookup_keys).any()


@deterministic_settings
@given(
    st.text("abc", min_size=4, max_size=9),
    st.text("abc", max_size=30),
    st.integers(0, 3),
)
def test_matches_agree_with_reference_edit_distance(pattern, text, max_edits):
    matches = find_matches(pattern, text, max_edits)
    min_distance = edit_distance(pattern, text, anywhere=True)
    assert min((match.edits for match in matches), default=None) == (
        min_distance if min_distance <= max_edits else None
    )
    assert all(
        edit_distance(pattern, text[start:end]) == edits
        for start, end, edits in matches
    )
    assert all(
        previous.end <= current.first for previous, current in zip(matches, matches[1:])
    )


def test_finds_all_adjacent_occurrences():
    assert find_matches("abcd", "abcdabcdxabxcd", 1) == [
        Match(0, 4, 0),
        Match(4, 8, 0),
        Match(9, 14, 1),
    ]


def test_ranges_merge_only_within_a_key():
    assert merge_ranges([(1, 4, 9), (2, 5, 6), (1, 0, 20), (1, 20, 22)]) == [
        (1, 0, 20),
        (1, 20, 22),
        (2, 5, 6),
    ]
