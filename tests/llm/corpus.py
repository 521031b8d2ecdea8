"""Helpers for building small synthetic corpora and reading source corpora into Python objects."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators.frames import create_small_df
from tests.support import get_data_folder

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Synthetic edge cases: no words, unusual whitespace, characters of up to four bytes, and special case mappings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "Two  WORDS ",
    "a\u00a0b\u2003c\x1cd\x85e\x00f",
    "İSTANBUL Straße ΟΔΟΣ Éé K\u212a",
    "😀😀 日本語のテキスト 👩‍👩‍👧 x\n😀😀 日本語のテキスト 👩‍👩‍👧 x\r\n",
    "it's <|endoftext|> we'll 12345 !!!   \n\n  end",
    "la " * 12,
]
# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = "input_text key line site cut spans words start range both found wins id a.b".split()


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random text in which word 5-grams are unlikely to repeat."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs from 0 and a distinct source for each."""
    return create_small_df(
        spark,
        [(doc_id, text, f"site{doc_id}") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"mine: {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])


def read_source_rows(name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_data_folder(scale)}/{name}.parquet").to_pylist()


def write_tables(spark: SparkSession, folder, **table_rows) -> str:
    """Write all corpus tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_small_df(spark, table_rows.get(name, []), schema).toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
