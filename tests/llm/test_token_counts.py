"""Test prefix token counts against encoding each prefix with the `tokenizers` library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from campaignmart.llm.jobs import TOKENIZER_FILE, token_lengths
from campaignmart.llm.prefix_bpe import PrefixCounter, Vocabulary
from campaignmart.llm.token_counts import (
    count_tokens,
    tokens_in_prefix,
    truncate_to_tokens,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_table_rows
from tests.support import rows

# Synthetic fragments that exercise context-dependent pre-tokenizer splits.
FRAGMENTS = [
    *"  \n\n\t 　\x1c\x85​'''!<|-é中😀𝔘٣²́",
    *"s t re ve ll d RE r l the ing aaaa 0000 19 <|endoftext|> <|endof information".split(),
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoded_length(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    return PrefixCounter(Vocabulary.from_file(tokenizer_file))


def test_prefix_counts_match_reference_tokenizer(counter, encoded_length):
    rng = random.Random(10)
    for _ in range(1500):
        text = "".join(rng.choices(FRAGMENTS, k=12))
        assert counter.counts(text).tolist() == [
            encoded_length(text[:end]) for end in range(len(text) + 1)
        ], text


def test_counts_match_reference_for_full_vocabulary_rare_characters_and_long_words(
    counter, encoded_length, tokenizer_file
):
    rng = random.Random(11)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    code_points = [*range(0xD800), *range(0xE000, 0x33000)]
    texts = [
        tokenizer.decode(
            rng.sample(range(tokenizer.get_vocab_size()), tokenizer.get_vocab_size())
        ),
        "".join(
            f"{chr(code_point)}'s" for code_point in rng.sample(code_points, 30_000)
        ),
        *(fragment * 20_001 for fragment in ("a", "-", " ", "\n", "xyz")),
    ]
    assert [counter.counts(text)[-1] for text in texts] == [
        encoded_length(text) for text in texts
    ]


def test_prefix_lookup_and_truncation_use_stored_counts(
    spark, tokenizer_file, encoded_length
):
    input_rows = [
        (None, "no id"),
        (0, "Some information about tokens"),
        (0, "Some information about tokens"),
    ]
    input_rows += enumerate(EDGE_CASE_TEXTS, 1)
    counts_df = count_tokens(documents(spark, input_rows), tokenizer_file)
    expected = []
    for doc_id, text in input_rows:
        prefixes = [(text or "")[:end] for end in range(40)]
        truncated_text = max(
            (prefix for prefix in prefixes if encoded_length(prefix) <= 2), key=len
        )
        expected.append(
            (doc_id, encoded_length(text), encoded_length(prefixes[13]), truncated_text)
        )
    assert (
        rows(
            counts_df.select(
                "doc_id", "n_tokens", tokens_in_prefix(13), truncate_to_tokens(2)
            )
        )
        == expected
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_lengths_job_matches_reference_tokenizer(
    spark, sample_dir, encoded_length
):
    lengths = [
        (row["doc_id"], len(row["text"].encode()), encoded_length(row["text"]))
        for row in read_table_rows(sample_dir)
    ]
    expected = sorted((*row, row[-1] > 1024) for row in lengths)
    assert (
        rows(
            token_lengths(spark, sample_dir),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )
