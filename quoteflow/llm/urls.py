"""URL filtering for web pages: apply allow/block rules first, then fall back to host reputation."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.documents import join_findings
from quoteflow.llm.expressions import (
    array_literal,
    lower_ascii,
    split_words,
    text_or_empty,
)
from quoteflow.llm.quality import MIN_WORDS
from quoteflow.llm.reputation import Reputation

ALLOW, BLOCK = "allow", "block"
MAX_BAD_RATE = 0.5
CONFIDENCE = 0.95

# Keywords that indicate gambling, pharmacy and adult spam.
SPAM_WORDS = ("bets", "betting", "casino", "jackpot", "pills", "porn", "viagra", "xxx")


class UrlRule(NamedTuple):
    """A ``verdict`` for a host and all its subdomains, applied to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: str = "url") -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1))


def extract_path(url: str = "url") -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def with_url_verdicts(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``bad_rate``, ``bad_rate_floor``, ``rule`` and ``verdict``.

    The longest matching rule applies; ties go to the longer host, then to ``block``. If none matches, ``rule`` is null
    and the page is blocked only if the lower bound on its host's bad rate at ``confidence`` exceeds ``max_bad_rate``.

    Null and malformed URLs map to the empty host, which is scored like any other host. All rows are preserved,
    including duplicates, and existing columns with the same names are overwritten.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}.")
    pages = pages.withColumns({"host": extract_host(), "path": extract_path()})
    pages = join_findings(
        pages,
        F.col("host"),
        reputation.of(pages, confidence).withColumnRenamed("host", "key"),
    )
    reputation_verdict = F.when(
        F.col("bad_rate_floor") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return pages.withColumn("rule", _best_matching_rule(rules)).withColumns(
        {
            "rule": F.concat("rule.host", "rule.path"),
            "verdict": F.coalesce("rule.verdict", reputation_verdict),
        }
    )


def label_pages_by_content(
    pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Label unreviewed pages using heuristics on their ``html``, returning ``host`` and ``is_bad`` per page.

    A page is bad if its visible text is too short, has few distinct words, has too many symbols or uppercase letters,
    or contains a spam word. The label is null if ``html`` is null.
    """
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^<>]*+>|&#?\w++;"
    )
    text = F.regexp_replace("html", markup_pattern, " ").alias("text")
    tokenized = pages.select(extract_host().alias("host"), text).withColumn(
        "words", split_words(F.col("text"))
    )
    n_words = F.array_size("words")
    violations = [
        n_words < MIN_WORDS,
        F.size(F.array_distinct("words")) < 2 * F.sqrt(n_words),
        F.regexp_count("text", F.lit(r"[#*$%|]")) > n_words / 4,
        F.regexp_count("text", F.lit(r"\p{Lu}")) > n_words * 2,
    ]
    if spam_words:
        violations.append(
            F.lower("text").rlike(
                rf"\b({'|'.join(re.escape(word.lower()) for word in spam_words)})\b"
            )
        )
    return tokenized.select(
        "host", F.when(F.isnotnull("text"), F.greatest(*violations)).alias("is_bad")
    )


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict == ALLOW,
        ),
    )
    rule_array = array_literal(
        (rule._asdict() for rule in ranked),
        "struct<verdict:string,host:string,path:string>",
    )

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), lower_ascii(rule.host))
        )
        return host_matches & F.col("path").startswith(rule.path)

    return F.get(F.filter(rule_array, matches_url), 0)
