"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.conftest import get_data_dir

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "id",
    "variant",
    "size",
    "serial",
    "salt",
    "digest",
    "bytes",
    "hash",
    "host",
    "kind",
    "label",
    "length",
    "edges",
    "slot",
    "others",
    "Kept",
    "shard",
    "grade",
    "secrets",
    "position",
    "class_id",
    "_work_",
    "_work_id",
    "a.b c",
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    source: str | None = "web"


def make_random_text(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrstü", k=rng.randint(2, 8))) for _ in range(words)
    )


def replace_words(text: str, positions, tag: object = "") -> str:
    """Replace the words at ``positions`` with new words that are unique per ``tag`` and position."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{tag}x{position}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Cover nulls in every column, empty and very long texts, extreme and duplicate ids, and duplicate rows."""
    return [
        Doc(9001, None),
        Doc(9002, ""),
        Doc(9003, " \t\n\x0b\x0c\r"),
        Doc(9004, "one"),
        Doc(9005, make_random_text(9005), None),
        Doc(None, make_random_text(9006)),
        Doc(None, make_random_text(9007)),
        Doc(None, None, None),
        Doc(9008, make_random_text(9008)),
        Doc(9008, make_random_text(9008)),
        Doc(9009, make_random_text(9009)),
        Doc(9009, make_random_text(9010)),
        Doc(-(2**63), "🙂 naïve café ΣΑΣ é ́ \x00 \x1c 語 " + make_random_text(9011)),
        Doc(2**63 - 1, make_random_text(9012, 60_000)),
    ]


def make_corpus_df(
    spark: SparkSession, docs: list[Doc], num_partitions: int = 2
) -> DataFrame:
    """Build a corpus with ``CONFLICTING_COLUMNS``, each holding its own name, and a non-comparable map column."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([doc._asdict() for doc in docs], schema)
    )
    extra_columns = [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return df.repartition(num_partitions).selectExpr(
        "*", *extra_columns, "map('k', 1) AS tags"
    )


def row_to_doc(row) -> Doc:
    return Doc(row["doc_id"], row["text"], row["source"])


def check_and_collect_rows(
    df: DataFrame, docs: list[Doc], replaced: tuple[str, ...] = ()
) -> list[dict]:
    """Collect the output of an operator that adds columns, asserting that it preserved all rows and other columns."""
    rows = df.toArrow().to_pylist()
    assert sorted(map(repr, map(row_to_doc, rows))) == sorted(map(repr, docs))
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )
    return rows


def load_docs(scale: str) -> list[Doc]:
    return list(
        map(
            row_to_doc,
            pq.read_table(f"{get_data_dir(scale)}/documents.parquet").to_pylist(),
        )
    )
