"""Remove boilerplate: lines that appear on many distinct sites.

Counting distinct sites rather than occurrences keeps a line that one site repeats a million times, but removes one that
appears once on each of several sites. Sites are counted with a HyperLogLog sketch, so each task shuffles one small row
per line regardless of its frequency. An exact count is used where the sketch's error could change the outcome.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.expressions import expand_struct, index_range, let, make_struct
from riskmart.llm.frames import document_key, lookup, pack, unpack, join_findings
from riskmart.session import materialize

_PADDING = " \t\v\f\r"
# Estimates within this many standard errors of the threshold are verified with an exact count.
_DOUBT = 6
# Lines this frequent go in the lookup table even if they appear on only one site, to avoid join skew.
FREQUENT_USES = 100_000


def _hash_lines(packed: DataFrame) -> DataFrame:
    """Return one narrow row per non-blank line, with a 128-bit hash of the trimmed line."""
    keyed = packed.select(
        expand_struct(
            make_struct(
                key=F.col("key"), site=F.col("site"), lines=F.split("text", "\n")
            )
        )
    )
    lines = keyed.select(
        "key", "site", F.posexplode("lines").alias("position", "content")
    )
    trimmed = F.btrim("content", F.lit(_PADDING))
    return lines.filter(trimmed != "").select(
        "key", "site", "position", F.unhex(F.md5(trimmed)).alias("line")
    )


def _find_boilerplate(
    occurrences: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    """Return occurrences of lines found on at least ``min_sites`` sites, with each line's smallest document id."""
    margin = max(1, math.ceil(min_sites * _DOUBT * 1.04 / math.sqrt(2**precision)))
    line_stats = occurrences.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("estimate"),
        F.min("key.id").alias("first_id"),
        F.count("*").alias("uses"),
    )
    is_candidate = F.col("estimate") >= min_sites - margin
    frequency = F.col("uses")
    line_lookup = materialize(
        line_stats.filter(
            (is_candidate & (frequency >= min_sites)) | (frequency >= FREQUENT_USES)
        )
    )
    candidates = materialize(
        lookup(occurrences, line_lookup, "line", "uses", spread="key").filter(
            is_candidate
        )
    )

    needs_recount = F.col("estimate") < min_sites + margin
    per_site = candidates.filter(needs_recount).groupBy("line", "site").count()
    exact_counts = materialize(
        per_site.groupBy("line").agg(
            F.count("site").alias("sites"), F.sum("count").alias("uses")
        )
    )
    confirmed = lookup(
        candidates.filter(needs_recount), exact_counts, "line", "uses", spread="key"
    ).filter(F.col("sites") >= min_sites)
    return candidates.filter(~needs_recount).unionByName(confirmed.drop("sites"))


def _drop_lines(lines: Column, cut: Column) -> Column:
    return F.array_join(
        F.transform(
            F.array_except(index_range(F.size(lines)), cut), lambda i: lines[i]
        ),
        "\n",
    )


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 8,
    keep_first: bool = False,
    precision: int = 12,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites, and add ``n_lines`` and ``n_lines_removed``.

    Lines are split on line feeds and trimmed of whitespace for comparison. Blank lines are kept, and the text becomes
    empty if every line is removed. With ``keep_first``, each line is kept in the document with the smallest id that
    contains it, preserving one copy of widely mirrored text. Each sketch has ``2 ** precision`` registers.

    Null text stays null and has zero lines. Null or empty sites are not counted, but their documents are still
    cleaned. Duplicate rows and rows with null or duplicate ids are all returned, each cleaned based on its own text.
    """
    site = F.nullif(F.col(site_column).cast("string"), F.lit(""))
    packed = pack(
        documents,
        key=document_key(id_column, text_column),
        text=F.col(text_column),
        site=site,
    )
    boilerplate = _find_boilerplate(_hash_lines(packed), min_sites, precision)
    if keep_first:
        boilerplate = boilerplate.filter(~F.col("key.id").eqNullSafe(F.col("first_id")))
    findings = boilerplate.groupBy("key").agg(F.collect_set("position").alias("cut"))

    lines = F.split("text", "\n")
    drop_positions = F.col("cut")
    cleaned = F.when(drop_positions.isNull(), F.col("text")).otherwise(
        let(lines, lambda bound: _drop_lines(bound, drop_positions))
    )
    return unpack(
        join_findings(packed, findings, 4 * F.size(drop_positions)),
        **{text_column: cleaned},
        n_lines=F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        n_lines_removed=F.coalesce(F.array_size(drop_positions), F.lit(0)).cast("long"),
    )
