"""Allow or block pages by URL, applying explicit rules first and falling back to host reputation."""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.expressions import expand_struct, null_to_empty, make_struct
from riskmart.llm.frames import lookup, pack, unpack
from riskmart.llm.reputation import COMMON_SUFFIXES, host_reputation
from riskmart.session import materialize

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path that follows the host, up to ``?`` or ``#``; empty if there is no host part."""
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def _match_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    by_priority = sorted(
        rules,
        key=lambda rule: (len(str(rule)), len(rule.host), rule.verdict),
        reverse=True,
    )
    matches = (
        F.when(
            r.fits(host, path),
            make_struct(name=F.lit(str(r)), verdict=F.lit(r.verdict)),
        )
        for r in by_priority
    )
    return F.coalesce(*matches, no_match)


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.25,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_low`` to every page.

    ``outcomes`` holds labelled pages, which need not appear in ``pages``: a URL and a boolean ``bad``. Each row counts
    once, and null labels are ignored. The longest matching rule takes precedence; ties prefer the longer host, then a
    block rule. If no rule matches, a page is blocked when its host's bad rate exceeds ``max_bad_rate`` with the given
    posterior ``confidence``. Pass the full Public Suffix List as ``suffixes`` if the common ones are not enough.

    A null URL, or one without ``://``, has an empty host and path, and the empty host is scored like any other. With no
    outcomes, only rules can block a page. Duplicate rows get the same verdict.
    """
    host = F.col("host")
    path = F.col("path")
    rule = F.col("rule")
    labelled = outcomes.select(
        extract_host(url_column).alias("host"), F.col("bad").cast("boolean")
    )
    unlabelled = pages.select(
        extract_host(url_column).alias("host"), F.lit(None).cast("boolean").alias("bad")
    )
    reputation = materialize(
        host_reputation(labelled.union(unlabelled), confidence, suffixes)
    )

    packed = pack(pages, id=F.col(id_column), url=F.col(url_column))
    parsed = packed.select(
        "*",
        expand_struct(make_struct(host=extract_host("url"), path=extract_path("url"))),
    )
    scored = lookup(parsed, reputation, "host", "pages", spread="id")
    reputation_verdict = F.when(F.col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return unpack(
        scored.withColumn("rule", _match_rule(rules, host, path)),
        "host",
        "path",
        rule=rule["name"],
        verdict=F.coalesce(rule["verdict"], reputation_verdict),
        bad_rate=F.col("bad_rate"),
        bad_rate_low=F.col("bad_rate_low"),
    )
