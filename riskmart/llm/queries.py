"""Predefined reports over a directory of corpus tables, each applying one operator with its production settings.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Long outputs are reported as
digests, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import (
    bpe,
    chat,
    decontamination,
    line_dedup,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_counts,
)
from riskmart.llm.expressions import expand_struct, make_struct
from riskmart.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
SHARDS = 24
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Symbols common in spam and link lists are rare in prose, so a page with at least this symbol ratio is labelled junk.
_JUNK_RATIO_THRESHOLD = 0.02


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_production_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env variable."""
    return bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def fit_quality_ratios(documents: DataFrame, labels: DataFrame) -> quality.NgramRatios:
    """Fit n-gram log ratios for documents labelled high quality and not toxic, relative to the full corpus."""
    trusted_labels = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    return quality.fit_ratios(
        documents, quality.sample_trusted_documents(documents, trusted_labels)
    )


def _sha256(items: Column, separator: str) -> Column:
    return F.sha2(F.array_join(items.cast("array<string>"), separator), 256)


def _is_junk(html: Column) -> Column:
    """Derive a weak junk label from a page's visible text, or null if it has none."""
    visible_text = F.regexp_replace(
        html, r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^>]*+>?|&#?\w++;", ""
    )
    return (
        F.try_divide(
            F.regexp_count(visible_text, F.lit(r"[#*$%&|!]")), F.length(visible_text)
        )
        >= _JUNK_RATIO_THRESHOLD
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. The pages have no human labels, so hosts are scored by their junk page rate."""
    pages = table(spark, data_dir, "pages")
    outcomes = pages.select(
        "url", expand_struct(make_struct(bad=_is_junk(F.col("html"))))
    )
    return filter_urls(pages.select("page_id", "url"), outcomes, URL_RULES)


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources from each document."""
    documents = table(spark, data_dir, "documents")
    return line_dedup.remove_boilerplate(documents).select(
        "doc_id", "text", "n_lines", "n_lines_removed"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base counts, its trusted-to-raw log ratio, and whether it passes the quality filter."""
    documents = table(spark, data_dir, "documents")
    scored = quality.score_quality(
        documents, fit_quality_ratios(documents, table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", *quality.BASE_COUNTS, "base_failed", "kept", "log_ratio"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of byte-balanced shards, with a checksum of each text computed after sharding.

    ``grown_shard`` is null because adding a shard moves every boundary under this strategy.
    """
    return sharding.assign_shards(table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token IDs and decoded text."""
    return bpe.round_trip(
        table(spark, data_dir, "documents"), load_production_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.col("token_ids"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    windows = decontamination.build_benchmark_windows(
        table(spark, data_dir, "benchmark")
    )
    return decontamination.find_contamination(
        table(spark, data_dir, "documents"), windows
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.sort_array(F.col("items").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per document line, with its character span and the number of tokens attributed to it."""
    documents = table(spark, data_dir, "documents")
    with_counts = token_counts.attribute_tokens(
        documents,
        load_production_vocabulary(tokenizer_dir),
        token_counts.line_sections("text"),
    )
    return with_counts.select(
        "doc_id", "n_tokens", F.posexplode_outer("sections").alias("line", "it")
    ).select(
        "doc_id",
        "line",
        F.col("it.name").alias("section"),
        F.col("it.start").alias("char_start"),
        F.col("it.end").alias("char_end"),
        F.col("it.tokens").cast("long").alias("n_tokens"),
        F.col("it.crossing").alias("n_crossing"),
        F.col("n_tokens").alias("document_tokens"),
    )


def chat_read_back(turns: DataFrame) -> DataFrame:
    """Format text conversations without segmenting, then parse the turns and loss-mask text back from the output."""
    with_parts = turns.withColumn(
        "parts", F.array(chat.part("text", text=F.col("text")))
    )
    formatted = F.col("formatted")
    parsed = make_struct(
        turns=chat.parse_turns(formatted),
        loss=chat.extract_masked_text(formatted, F.col("loss_spans")),
    )
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return (
        chat.format_conversations(with_parts, segment_turns=None)
        .select("*", expand_struct(parsed))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            _sha256(transcript, "").alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length(formatted).cast("long").alias("formatted_chars"),
            F.size("attachments").cast("long").alias("n_attachments"),
            "expanded_tokens",
        )
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of pattern-based findings, and the spans of all findings."""
    documents = table(spark, data_dir, "documents")
    pattern_kinds = [kind for kind in secret_scan.SECRET_KINDS if kind != "random"]

    def format_spans(*kinds: str) -> Column:
        matching_spans = F.filter("secrets", lambda span: span["kind"].isin(*kinds))
        return F.transform(
            matching_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return secret_scan.find_secrets(
        documents, secret_scan.calibrate_thresholds(documents)
    ).select(
        "doc_id",
        *(
            F.size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        _sha256(format_spans(*pattern_kinds), ",").alias("base_sha256"),
        F.array_join(format_spans(*secret_scan.SECRET_KINDS), ",").alias("spans"),
    )
