"""Test line deduplication against a brute-force pairwise comparison."""

import random
from collections import Counter
from functools import cache
from os.path import commonprefix

import pytest

from campaignmart.llm.line_dedup import find_duplicate_lines, remove_duplicate_lines
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    compute_edit_distances,
    generate_prose,
    records,
    words_of,
)
from tests.support import rows


def add_typo(rng: random.Random, line: str) -> str:
    """Apply at most one random insertion, deletion or substitution to the line."""
    pos = rng.randint(0, len(line))
    return (
        line[:pos]
        + rng.choice(["", "a", "b", "é", "😀"])
        + line[pos + rng.randint(0, 1) :]
    )


@cache
def distance(first: str, second: str) -> int:
    """Return the Levenshtein distance, capped at 3."""
    if abs(len(first) - len(second)) > 2:
        return 3
    prefix_length = len(commonprefix([first, second]))
    return min(
        compute_edit_distances(first[prefix_length:], second[prefix_length:])[-1], 3
    )


@pytest.mark.parametrize(("max_edits", "longest"), [(0, 20), (1, 75), (2, 20)])
def test_find_duplicate_lines_matches_brute_force(cluster_like, max_edits, longest):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("ab é", k=length)) for length in range(1, longest)]
    for _ in range(450):
        lines.append(add_typo(rng, rng.choice(lines)))
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)
    ] + EDGE_CASE_TEXTS
    lines_by_pos = {
        (doc_id, line_idx): line
        for doc_id, text in enumerate(texts)
        for line_idx, line in enumerate((text or "").split("\n"))
    }
    lines_by_pos = {pos: line for pos, line in lines_by_pos.items() if words_of(line)}

    expected = []
    for pos, line in lines_by_pos.items():
        candidates = [
            (other_pos, distance(line, lines_by_pos[other_pos]))
            for other_pos in lines_by_pos
            if other_pos < pos
        ]
        if matches := [
            (edits > 0, *other_pos, edits)
            for other_pos, edits in candidates
            if edits <= max_edits
        ]:
            expected.append((*pos, *min(matches)[1:]))
    assert (
        rows(find_duplicate_lines(documents(cluster_like, enumerate(texts)), max_edits))
        == expected
    )
    assert Counter(edits for *_, edits in expected)[max_edits] > 30


def test_remove_duplicate_lines_rebuilds_text_and_handles_edge_cases(spark):
    long_line = generate_prose(random.Random(3), 300).replace("\n", " ")
    input_rows = [
        (1, f"Sign up today\n\nkept\nkept\n{long_line}"),
        (2, f"Sign up to day\n\n{long_line[:5000]}{long_line[5001:]}\nketp"),
        (3, "Sign up today"),
        (3, "Sign up today"),
        (4, None),
        (5, ""),
        (None, "Sign up today"),
    ]
    result = remove_duplicate_lines(documents(spark, input_rows))
    assert rows(result, "doc_id", "text", "n_lines", "n_removed", "n_near") == [
        (None, "Sign up today", 1, 0, 0),
        (1, f"Sign up today\n\nkept\n{long_line}", 5, 1, 0),
        (2, "\nketp", 4, 2, 2),
        (3, "", 1, 1, 0),
        (3, "", 1, 1, 0),
        (4, None, 0, 0, 0),
        (5, "", 0, 0, 0),
    ]
    assert all(row[name] == name for row in records(result) for name in CLASHING_NAMES)


def test_ignores_lines_shorter_than_min_chars(spark):
    docs = documents(spark, [(1, "}\nreturn total\n}"), (2, "}\nreturn total")])
    assert rows(find_duplicate_lines(docs, max_edits=0, min_chars=5)) == [
        (2, 1, 1, 1, 0)
    ]
