"""Helpers for small test corpora. All text is synthetic, built from random syllables or edge-case characters."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "X",
    "É é İ ß 😀 中文\x1c\x85",
    "nul\x00 nul \x00",
    "\n\nend\n",
]

# Names that collide with the operators' internal columns, plus two that require quoting.
CLASHING_NAMES = (
    "row",
    "key",
    "count",
    "word",
    "line",
    "block",
    "spans",
    "lane",
    "copies",
    "_salt",
    "a.b",
    "c `d`",
)

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvzñ" for vowel in "aeiouö"
]
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randint(6, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def generate_low_quality_text(rng: random.Random, variant: int) -> str:
    words = generate_words(rng, rng.randint(70, 150))
    return [
        " ".join(word + rng.choice("#*$%&") * 3 for word in words),
        " | ".join(words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join([words[0]] * len(words)),
        "\n".join([generate_prose(rng, 2)] * 12),
    ][variant % 5]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE if lower else {})
    )


def compute_edit_distances(
    pattern: Sequence, text: Sequence, anywhere: bool = False
) -> list[int]:
    """Return the edit distance from `pattern` to each prefix of `text`, or to its closest suffix if `anywhere`."""
    row = [0 if anywhere else length for length in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def documents(
    spark: SparkSession, doc_rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs, with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_df(spark, "doc_id bigint, text string", doc_rows).repartition(3)
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def write_corpus(
    data_dir: Path,
    docs: Sequence[tuple],
    labels: Sequence[tuple] = (),
    items: Sequence[tuple] = (),
) -> str:
    """Write `documents` (doc_id, text, source), `labels` (doc_id, quality) and `benchmark` (item_id, text)."""
    tables = {
        "documents": (
            docs,
            {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
        ),
        "labels": (labels, {"doc_id": pa.int64(), "quality": pa.int32()}),
        "benchmark": (items, {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, (rows, column_types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return connection.sql(query).to_arrow_table()
