"""Test DataFrame staging and executor-side word splitting and hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from campaignmart.llm.arrays import (
    split_words,
    slice_text_batches,
    window_hashes,
    word_hashes,
)
from campaignmart.llm.frames import stage, stage_with_cleanup
from campaignmart.sources.files import HadoopPath
from tests.llm.corpus import words_of

TEXTS = st.lists(st.text("ab\x00é😀  \t\n\x0b", max_size=40), min_size=1)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_batch_slicing_and_splitting_preserve_all_words(texts):
    actual = []
    for batch in slice_text_batches([pa.record_batch({"text": texts})], size=50):
        words, offsets = split_words(batch["text"])
        actual += [
            words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
        ]
    assert actual == [words_of(text) for text in texts]


@settings(database=None, deadline=None)
@given(st.lists(st.text("a\x00", min_size=1, max_size=20)), st.integers(1, 4))
def test_window_hashes_match_iff_windows_are_equal(words, window_size):
    hashes = window_hashes(
        word_hashes(pa.array(["skipped", *words])[1:]), window_size
    ).tolist()
    windows = [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_stage_with_cleanup_deletes_intermediate_files_and_preserves_conf(spark):
    session = spark.newSession()
    intermediate_files = []
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "99")
    original_conf = session.conf.getAll

    def build_result():
        intermediate_df = stage(session.range(5))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 1")

    result = stage_with_cleanup(session, build_result)
    assert result.count() == 3 and session.conf.getAll == original_conf
    assert all(
        session.conf.get("spark.checkpoint.dir") in file for file in result.inputFiles()
    )
    assert intermediate_files and not any(
        HadoopPath(session, file).exists() for file in intermediate_files
    )
