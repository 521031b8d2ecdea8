"""From raw documents to token ids: quality filter, line dedup, near dedup, decontamination and encoding.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR WORK_DIR

Each stage writes Parquet that the next stage reads, so an interrupted run resumes after its last completed stage.
Every stage except the last preserves the ``documents`` schema, and all stages handle empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import bpe, decontamination, line_dedup, quality, queries, simhash
from riskmart.llm.expressions import null_to_empty
from riskmart.llm.frames import pack, unpack
from riskmart.session import build_session, new_scratch_path
from riskmart.sources.storage import Storage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or dissimilar to the trusted set.

    Duplicate rows are either all kept or all dropped.
    """
    ratios = queries.fit_quality_ratios(docs, queries.table(spark, sf_dir, "labels"))
    return unpack(
        quality.score_quality(pack(docs, text=F.col("text")), ratios).filter("kept")
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, recompute ``n_chars``, and drop boilerplate-only documents.

    A shared line is kept in the first document containing it, so that widely mirrored text is not lost entirely.
    Text that was already null or blank passes through unchanged.
    """
    packed_df = pack(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
    )
    cleaned_df = line_dedup.remove_boilerplate(packed_df, keep_first=True)
    is_boilerplate_only = (F.col("n_lines_removed") > 0) & ~F.col("text").rlike(r"\S")
    return unpack(
        cleaned_df.filter(~is_boilerplate_only),
        "text",
        n_chars=F.length("text").cast("long"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the first document in each SimHash cluster. Null and blank texts form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    windows = decontamination.build_benchmark_windows(
        queries.table(spark, sf_dir, "benchmark")
    )
    return decontamination.decontaminate(docs, windows, remove="documents")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the text round-trips). Null text counts as empty."""
    encoded_df = bpe.round_trip(
        pack(docs, text=null_to_empty("text")), queries.load_production_vocabulary()
    )
    is_lossless = F.col("decoded") == F.col("text")
    return unpack(
        encoded_df,
        "token_ids",
        n_tokens=F.size("token_ids").cast("long"),
        lossless=is_lossless,
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Stage outputs are written to ``work_dir``, by default a new directory under ``spark.checkpoint.dir``. Completed
    stages are skipped, so a work directory must not be reused for a different input. It is never cleaned up.
    """
    work_dir = work_dir or new_scratch_path(spark)
    storage = Storage(spark)
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempts = len(storage.names(f"{work_dir}/{name}", "attempt-*"))
        if not storage.exists(f"{work_dir}/{name}/attempt-{attempts}/_SUCCESS"):
            attempts += 1
            stage(spark, docs, sf_dir).write.parquet(
                f"{work_dir}/{name}/attempt-{attempts}"
            )
        docs = spark.read.parquet(f"{work_dir}/{name}/attempt-{attempts}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("work_dir", help="shared folder for the table of each stage")
    args = parser.parse_args()
    tokens_df = run(build_session("corpus-pipeline"), args.data_dir, args.work_dir)
    tokens_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
