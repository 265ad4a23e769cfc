import random

import numpy as np
import pyarrow as pa

from barhouse.llm.repeated_passages import (
    GEAR,
    GEAR_SHIFT,
    Chunker,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    collect_by_id,
    create_dataframe,
    generate_text,
    with_clashing_columns,
)


def chunk_texts(*texts: str) -> list[list[str]]:
    chunks = [[] for _ in texts]
    for row, start, end, _ in zip(*Chunker().chunk(pa.array(texts))):
        chunks[row].append(texts[row].encode()[start:end].decode())
    return chunks


def test_gear_hash_matches_rolling_definition():
    data = random.Random(1).randbytes(300)
    rolling_hash = 0
    expected = []
    for byte in data:
        expected.append(
            rolling_hash := ((rolling_hash << GEAR_SHIFT) + int(GEAR[byte])) % 2**32
        )
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunking_is_lossless_and_independent_of_batching():
    rng = random.Random(2)
    texts = [
        generate_text(rng, 300),
        "",
        "a",
        "a" * 500,
        "".join(rng.choices("語文字漢😀", k=300)),
        "\n" * 99,
        generate_text(rng, 40),
    ]
    batch_chunks = chunk_texts(*texts)
    assert list(map("".join, batch_chunks)) == texts
    assert batch_chunks == [chunk_texts(text)[0] for text in texts]


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(random.Random(3), 2000)
    before, after = chunk_texts(
        text, "Something new. " + text[:5000] + " and more " + text[5000:]
    )
    assert len(before) > 250 and len(set(before) - set(after)) <= 7


def test_removes_only_later_occurrences_of_passages(spark):
    rng = random.Random(4)
    passages = [generate_text(rng, 51) for _ in range(100)]
    texts = {
        n: f"{generate_text(rng, rng.randint(5, 80))} {passages[n % 100]} {generate_text(rng, 30)}"
        for n in range(200)
    }
    texts |= {n: f"{generate_text(rng, 20)} {passages[0]}" for n in range(200, 350)}
    texts |= {
        n: f"{generate_text(rng, 60)}\nA line that many texts share.\n{generate_text(rng, 60)}"
        for n in range(350, 400)
    }
    cleaned = collect_by_id(
        remove_repeated_passages(create_dataframe(spark, texts.items()))
    )
    assert {n for n, row in cleaned.items() if row.removed_bytes} == set(
        range(100, 350)
    )
    for n, row in cleaned.items():
        remaining = texts[n].encode()
        for start, end in reversed(row.removed_spans):
            assert (
                remaining[start:end].decode().strip()
                in passages[n % 100 if n < 200 else 0]
            )
            remaining = remaining[:start] + remaining[end:]
        assert (row.text.encode(), row.removed_bytes) == (
            remaining,
            len(texts[n].encode()) - len(remaining),
        )
    assert sum(cleaned[n].removed_bytes for n in range(100, 200)) > 0.7 * len(
        "".join(passages).encode()
    )


def test_matches_repeated_word_runs_of_different_lengths(spark):
    rng = random.Random(6)
    texts = [
        f"{generate_text(rng, 30)} {'again ' * count}{generate_text(rng, 30)}"
        for count in (70, 95)
    ]
    assert (
        max(len(chunk.encode()) for chunks in chunk_texts(*texts) for chunk in chunks)
        < 64 + 12
    )
    second_doc = collect_by_id(
        remove_repeated_passages(create_dataframe(spark, enumerate(texts)))
    )[1]
    assert second_doc.text.count("again") < 25
    assert second_doc.text.replace("again ", "") == texts[1].replace("again ", "")


def test_fully_removes_passages_over_fifty_words_regardless_of_word_length(spark):
    rng, texts, expected = random.Random(7), [], []
    for n in range(40):
        words = [
            "".join(rng.choices("abcdefghijklmnop", k=1 + n % 5))
            for _ in range(51 + n % 3)
        ]
        # The excerpt is too short to count as the passage's first occurrence.
        excerpt = " ".join(words[10:31])
        first_occurrence = f"first{n} {' '.join(words)} one{n}"
        texts += [excerpt, first_occurrence, f"second{n} {' '.join(words)} two{n}"]
        expected += [excerpt, first_occurrence, f"second{n} two{n}"]
    fifty_words = " ".join(rng.choices("qrstuvwxyz", k=50))
    texts += [
        f"a {fifty_words} b",
        f"c {fifty_words} d",
        f"e {fifty_words} d f",
        "0 " * 52,
    ]
    expected += [f"a {fifty_words} b", f"c {fifty_words} d", "e f", "0 "]
    cleaned = collect_by_id(
        remove_repeated_passages(create_dataframe(spark, enumerate(texts)))
    )
    assert [cleaned[n].text for n in range(len(texts))] == expected


def test_handles_edge_case_rows(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 30_000)
    passage = generate_text(rng, 80)
    duplicate_text = generate_text(rng, 90)
    unique_text = generate_text(rng, 90)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
        (5, f"{passage} {passage}"),
        (None, duplicate_text),
    ]
    rows += [
        (6, duplicate_text),
        (6, duplicate_text),
        (7, duplicate_text),
        (7, unique_text),
    ]
    cleaned = remove_repeated_passages(
        with_clashing_columns(create_dataframe(spark, rows))
    ).collect()
    texts = {n: sorted(row.text for row in cleaned if row.doc_id == n) for n, _ in rows}
    (deduplicated_text,) = texts.pop(5)
    assert (
        deduplicated_text.startswith(passage)
        and len(deduplicated_text) < len(passage) + 150
    )
    assert texts == {
        1: [""],
        2: [""],
        3: [long_text],
        4: [""],
        6: [duplicate_text, duplicate_text],
        7: ["", unique_text],
        None: [""],
    }
    assert remove_repeated_passages(create_dataframe(spark, [])).count() == 0
