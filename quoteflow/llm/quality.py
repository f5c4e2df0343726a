"""Document quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule computes a ratio that is high in low-quality text. Cutoffs are calibrated per stratum on a labelled
holdout set, considering only candidates that satisfy an exact binomial bound:

If each of ``R`` rules rejects at most ``k`` of a stratum's ``n`` good holdout documents, then the probability that
their combined false rejection rate in that stratum exceeds ``a`` is at most ``P(Binomial(n, a) < R (k + 1))``
(the tolerance regions of Wald, 1943, and Tukey, 1947). The bound holds simultaneously for all rules and cutoffs.
A Bonferroni correction extends it to all strata.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.documents import join_findings, null_safe_key, text_key
from quoteflow.llm.expressions import evaluate_once, split_words, text_or_empty
from quoteflow.session import checkpoint_rows

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Ratios are quantised into this many bins to limit the number of candidate cutoffs per stratum and rule.
_STEPS = 1000


class Rule(NamedTuple):
    """A quality rule that flags documents with a high ratio of the metric ``part`` to the metric ``whole``."""

    name: str
    part: str
    whole: str


RULES = (
    Rule("symbols", "n_symbols", "word_chars"),
    Rule("capitals", "n_capitals", "word_chars"),
    Rule("repeated_lines", "n_dup_lines", "n_lines"),
    Rule("repeated_words", "n_repeat_words", "n_words"),
)


@dataclass(frozen=True)
class RiskBound:
    """Bounds the false rejection rate of every stratum by ``false_rejection``, at the given ``confidence`` level.

    This is an upper bound, not a target: a rule rejects an additional good document only if doing so also rejects
    more than ``good_worth`` additional bad ones.
    """

    false_rejection: float = 0.05
    confidence: float = 0.9
    good_worth: float = 20.0

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                f"Need a false rejection in (0, 1) and a confidence in [0.5, 1), got {self}."
            )


DEFAULT_RISK_BOUND = RiskBound()


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    risk: RiskBound = DEFAULT_RISK_BOUND,
) -> DataFrame:
    """Run :func:`measure` on all rows, :func:`calibrate_cutoffs` on the labelled ones, then :func:`apply_cutoffs` on all."""
    metrics = checkpoint_rows(measure(docs, stratum))
    return apply_cutoffs(
        metrics, calibrate_cutoffs(metrics, labels, rules, risk), rules
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    risk: RiskBound = DEFAULT_RISK_BOUND,
) -> DataFrame:
    """Return the input rows that pass :func:`assess_quality`, unchanged."""
    rejected = assess_quality(
        docs, labels, stratum=stratum, rules=rules, risk=risk
    ).where(~F.col("kept"))
    return join_findings(
        docs, text_key(stratum), rejected.select("key").distinct(), "left_anti"
    )


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``key`` and quality metrics for each input row, including duplicates.

    The metrics are ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_capitals``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier one)
    and ``n_repeat_words`` (words in trigrams that occur more than once). ``base_failed`` flags texts that are too
    short or mostly repetitive. Null text is treated as empty.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    tokenized = docs.select(
        "doc_id",
        F.col(stratum).cast("string").alias("stratum"),
        text_key(stratum).alias("key"),
        text.alias("text"),
        split_words(text).alias("words"),
        lines.alias("lines"),
    ).withColumn(
        "windows", F.sort_array(evaluate_once(F.col("words"), _hashed_windows))
    )
    repeated_word_count = evaluate_once(
        F.struct("words", "windows"),
        lambda doc: _count_repeated_words(doc.words, doc.windows),
    )
    metric_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(F.size("windows") > 1, repeated_word_count).otherwise(
            0
        ),
    }
    metrics = tokenized.select(
        "doc_id",
        "stratum",
        "key",
        *(expr.cast("long").alias(name) for name, expr in metric_exprs.items()),
    )
    is_repetitive = (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    risk: RiskBound = DEFAULT_RISK_BOUND,
) -> DataFrame:
    """Select a ``cutoff`` per ``stratum`` and ``rule``, with its ``good_rejected`` and ``bad_rejected`` counts.

    ``labels`` maps ``doc_id`` to a ``quality`` of 1 or 0. Null labels are ignored, and conflicts resolve to the minimum.
    The holdout set is the labelled documents without ``base_failed``; the guarantee applies to documents from the
    same distribution. Null is treated as its own stratum. A rule gets no cutoff if it offers no net gain or there
    are too few labels to satisfy the risk bound.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    holdout = metrics.where(~F.col("base_failed")).distinct().join(doc_labels, "doc_id")
    rule_bins = F.array(
        *(
            F.struct(F.lit(rule.name).alias("rule"), _step(rule).alias("step"))
            for rule in rules
        )
    )
    histogram = holdout.select("stratum", "good", F.inline(rule_bins)).groupBy(
        "stratum", "rule", "step"
    )
    histogram = checkpoint_rows(
        histogram.agg(
            F.count_if("good").alias("goods"), F.count_if(~F.col("good")).alias("bads")
        )
    )

    strata = histogram.where(F.col("rule") == rules[0].name).groupBy(
        null_safe_key("stratum").alias("key")
    )
    strata = strata.agg(F.sum("goods").alias("n_good"))
    alpha = (1 - risk.confidence) / max(1, strata.count())
    strata = strata.withColumn(
        "allowance", binomial_allowance(F.col("n_good"), risk.false_rejection, alpha)
    )

    ascending_window = Window.partitionBy("stratum", "rule").orderBy("step")
    higher_bins_window = (
        Window.partitionBy("stratum", "rule")
        .orderBy(F.desc("step"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = join_findings(histogram, null_safe_key("stratum"), strata).withColumns(
        {
            # Use the midpoint to the next observed value to maximise the margin on both sides.
            "cutoff": (F.col("step") + F.lead("step").over(ascending_window) - 1)
            / (2 * _STEPS),
            "good_rejected": F.sum("goods").over(higher_bins_window),
            "bad_rejected": F.sum("bads").over(higher_bins_window),
        }
    )
    gain = F.col("bad_rejected") - F.col("good_rejected") * risk.good_worth
    feasible = candidates.where(
        ((F.col("good_rejected") + 1) * len(rules) <= F.col("allowance")) & (gain > 0)
    )
    best_cutoff = F.max_by(
        F.struct("cutoff", "n_good", "good_rejected", "bad_rejected"),
        F.struct(gain, "cutoff"),
    )
    return (
        feasible.groupBy("stratum", "rule")
        .agg(best_cutoff.alias("best"))
        .select("stratum", "rule", "best.*")
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` (rules whose cutoff is exceeded) and ``kept`` (no failed rules and not ``base_failed``)."""
    cutoff_map = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
        "cutoffs"
    )
    joined = join_findings(
        metrics,
        null_safe_key("stratum"),
        cutoffs.groupBy(null_safe_key("stratum").alias("key")).agg(cutoff_map),
    )
    failures = (
        F.when(_rule_ratio(rule) > F.col("cutoffs")[rule.name], F.lit(rule.name))
        for rule in rules
    )
    joined = joined.withColumn(
        "failed_rules", F.array_compact(F.array(*failures))
    ).drop("cutoffs")
    return joined.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def binomial_allowance(trials: Column, probability: float, alpha: float) -> Column:
    """Return the largest ``m`` with ``P(Binomial(trials, probability) < m) <= alpha``.

    Uses the exact CDF and requires ``alpha <= 0.5``.
    """

    def make_state(log_pmf: Column, cdf: Column, allowance: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_term"), cdf.alias("total"), allowance.alias("passed")
        )

    def add_term(acc: Column, successes: Column) -> Column:
        cdf = acc.total + F.exp(acc.log_term)
        next_log_pmf = acc.log_term + F.log(
            (trials - successes) / (successes + 1) * (probability / (1 - probability))
        )
        return make_state(next_log_pmf, cdf, acc.passed + (cdf <= alpha).cast("long"))

    zero = F.lit(0).cast("long")
    initial_state = make_state(trials * F.log1p(F.lit(-probability)), F.lit(0.0), zero)
    return F.aggregate(
        F.sequence(zero, F.ceil(trials * probability)), initial_state, add_term
    ).passed


def _rule_ratio(rule: Rule) -> Column:
    return F.col(rule.part) / F.greatest(rule.whole, F.lit(1))


def _step(rule: Rule) -> Column:
    return F.ceil(_rule_ratio(rule) * _STEPS)


def _hashed_windows(words: Column) -> Column:
    """Pack each word trigram into a long, with its hash in the upper 32 bits and its start index in the lower 32."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0)))
    return F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*_trigram_at(words, start)), 32) + start,
    )


def _count_repeated_words(words: Column, sorted_hashes: Column) -> Column:
    """Count the words covered by repeated trigrams. Trigram strings are only built for matching hashes."""

    def decode_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *_trigram_at(words, start)).alias("window"),
            start.alias("start"),
        )

    candidates = F.sort_array(
        F.transform(
            _filter_repeated_entries(
                sorted_hashes, lambda packed: F.shiftright(packed, 32)
            ),
            decode_trigram,
        )
    )
    repeated_trigrams = evaluate_once(
        candidates,
        lambda trigrams: _filter_repeated_entries(trigrams, lambda entry: entry.window),
    )
    word_positions = F.transform(
        repeated_trigrams, lambda entry: F.sequence(entry.start, entry.start + 2)
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _trigram_at(words: Column, start: Column) -> list[Column]:
    return [F.get(words, start), F.get(words, start + 1), F.get(words, start + 2)]


def _filter_repeated_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Filter a sorted array to the entries that share their ``key`` with an adjacent entry."""

    def has_duplicate(entry: Column, index: Column) -> Column:
        return (key(entry) == key(F.get(entries, index - 1))) | (
            key(entry) == key(F.get(entries, index + 1))
        )

    return F.filter(entries, has_duplicate)
