"""Test the q-gram filter against full alignment, and decontamination on injected benchmark passages."""

import random

import pyarrow as pa
import pytest

from campaignmart.llm import qgram_filter
from campaignmart.llm.decontamination import (
    MatchOptions,
    detect_contamination,
    drop_contaminated,
)
from campaignmart.llm.jobs import benchmark_contamination
from campaignmart.llm.qgram_filter import NormalizedTexts, PassageIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    compute_edit_distances,
    generate_prose,
    records,
    read_table_rows,
)
from tests.support import create_df, rows


def corrupt_text(rng: random.Random, text: str, max_edits: int) -> str:
    """Apply up to `max_edits` random character edits to the text."""
    for _ in range(max_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh"])
def test_qgram_matching_has_no_false_negatives_or_false_positives(
    monkeypatch, alphabet
):
    monkeypatch.setattr(qgram_filter, "_SCAN_CHARS", 333)
    monkeypatch.setattr(qgram_filter, "_MAX_HITS_AT_ONCE", 500)
    rng = random.Random(8)

    def generate_text(length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    passages = [generate_text(length) for length in (12, 20, 33, 40, 40)]
    corrupted_passages = (
        corrupt_text(rng, rng.choice(passages), rng.randint(0, 9)) for _ in range(200)
    )
    texts = [
        generate_text(rng.choice([0, 9])) + text + generate_text(rng.choice([0, 9]))
        for text in corrupted_passages
    ]
    expected = {
        (text_idx, passage_idx): edits
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := min(compute_edit_distances(passage, text, anywhere=True)))
        <= 15 * len(passage) // 100
    }
    index = PassageIndex(passages, q=4, error_rate=0.15)
    actual = {}
    normalized = NormalizedTexts(pa.array(texts), index.max_edits + 1)
    for passage_indices, starts, ends, edits in index.matches(normalized.codes):
        for pair, distance in zip(
            zip(normalized.locate(starts, ends)[0].tolist(), passage_indices.tolist()),
            edits.tolist(),
        ):
            actual[pair] = min(distance, actual.get(pair, distance))
    assert actual == expected
    assert 60 < len(expected)


def test_locates_edited_rewrapped_and_partial_copies(spark):
    rng = random.Random(9)
    items = [generate_prose(rng, 5) for _ in range(4)]
    filler = generate_prose(rng, 4) + " \n\n  "
    long_filler = generate_prose(rng, 6000)
    input_rows = [
        (1, f"{filler}{items[0]} {filler}"),
        (2, filler + items[1].upper().replace(" ", "\r\n  ")),
        (3, corrupt_text(rng, items[2], len(items[2]) // 15)),
        (4, long_filler + items[3][40:165]),
        (5, items[0][:60]),
        (6, items[0][60:120]),
        (None, items[0] + items[1]),
        (None, filler),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs = documents(spark, [*input_rows, input_rows[0]])
    benchmark_rows = [
        *enumerate(items),
        (0, items[0]),
        (7, None),
        (8, "x"),
        (None, generate_prose(rng, 2)),
    ]
    benchmark = create_df(spark, "item_id bigint, text string", benchmark_rows)

    result = detect_contamination(docs, benchmark, MatchOptions(passages_per_block=24))
    assert result.count() == len(input_rows) + 1
    expected_flagged = [(None, 2), (1, 1), (1, 1), (2, 1), (3, 1), (4, 1)]
    assert rows(result.filter("contaminated"), "doc_id", "n_items") == expected_flagged
    expected_span = {
        "start": len(filler),
        "end": len(filler + items[0]),
        "item_id": 0,
        "edits": 0,
    }
    assert records(detect_contamination(docs, benchmark).filter("doc_id = 1"))[0][
        "spans"
    ] == [expected_span]

    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert rows(clean_docs, "doc_id") == rows(
        result.filter("NOT contaminated"), "doc_id"
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(input_rows) + 1


def test_job_flags_exact_matches_and_requires_substantial_overlap(spark, sample_dir):
    items = [row["text"] for row in read_table_rows(sample_dir, "benchmark")]
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample_dir)}
    flagged_ids = {
        row["doc_id"]
        for row in records(benchmark_contamination(spark, sample_dir))
        if row["contaminated"]
    }
    assert (
        flagged_ids
        >= {
            doc_id
            for doc_id, text in texts.items()
            if any(item in text for item in items)
        }
        != set()
    )
    substrings = [
        item[start : start + 40] for item in items for start in range(len(item) - 39)
    ]
    assert all(
        any(substring in texts[doc_id] for substring in substrings)
        for doc_id in flagged_ids
    )
