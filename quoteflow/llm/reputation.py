"""Empirical Bayes estimation of web host reputation.

The bad-page rate is modelled at four levels: global, public suffix, registered domain and host. Each site's rate
has a beta prior centred on its parent's leave-one-out estimate. The prior strength at each level is estimated from
the variance between sites at that level. A host with few pages is therefore shrunk towards its domain, while one
with many pages stays close to its observed rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.lookup import lookup_join
from quoteflow.session import checkpoint_rows, checkpoint_with_metrics

# The most common multi-label public suffixes. For any other host, the suffix is its last label.
PUBLIC_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)
LEVELS = ("suffix", "domain", "host")
# Bounds on the intraclass correlation of pages within a site, equivalent to a prior strength of 1 to 99 pages.
LEAST_LIKENESS, MOST_LIKENESS = 0.01, 0.5
# Cap on a site's effective sample size, so that large sites do not dominate the estimates for other sites.
MAX_EFFECTIVE_PAGES = 20
_GRID_POINTS = 400


@dataclass(frozen=True)
class Reputation:
    """Posterior bad-page rates per site, fitted on labelled pages.

    ``sites`` has one row per ``site``, an array of up to three names from suffix to host, with the ``alpha`` and
    ``beta`` of its posterior. An array that ends in null is the fallback for unseen sites under that parent.
    """

    sites: DataFrame
    public_suffixes: Sequence[str]

    @classmethod
    def fit(
        cls, outcomes: DataFrame, public_suffixes: Sequence[str] = PUBLIC_SUFFIXES
    ) -> Reputation:
        """Fit the model on each page's ``host`` and ``is_bad`` label. Pages with a null label are ignored."""
        host_counts = outcomes.groupBy("host").agg(
            F.count("is_bad").alias("pages"), F.count_if("is_bad").alias("bad_pages")
        )
        site = host_hierarchy(F.col("host"), public_suffixes)
        level_counts = [
            checkpoint_rows(
                _pool_counts(host_counts.where(F.col("pages") > 0), site, F.lit(1.0))
            )
        ]
        for _ in LEVELS[1:]:
            level_counts.append(
                checkpoint_rows(
                    _pool_counts(level_counts[-1], _parent_site(), _page_weight())
                )
            )

        global_counts = (
            level_counts[-1]
            .agg(*_weighted_page_totals(_page_weight()))
            .withColumn("site", F.array().cast("array<string>"))
        )
        parents = _compute_posterior(
            global_counts, mean=F.lit(0.5), strength=F.lit(2.0)
        )
        posteriors = []
        for children in reversed(level_counts):
            parents, unseen_sites = _shrink_to_parents(children, parents)
            posteriors += [parents, unseen_sites]
        return cls(reduce(DataFrame.unionByName, posteriors), public_suffixes)

    def of(self, hosts: DataFrame, confidence: float) -> DataFrame:
        """Return the posterior mean ``bad_rate`` and lower bound ``bad_rate_floor`` for each distinct ``host``.

        The bound is a one-sided credible bound at level ``confidence``. A host without labelled pages falls back
        to the unseen-site estimate of its nearest known ancestor.
        """
        site = host_hierarchy(F.col("host"), self.public_suffixes)
        candidates = F.array(
            site,
            *(
                _unseen_child_site(F.slice(site, 1, depth))
                for depth in reversed(range(len(LEVELS)))
            ),
        )
        candidates = (
            hosts.select("host")
            .distinct()
            .select("host", F.posexplode(candidates).alias("rank", "site"))
        )
        matches = lookup_join(
            checkpoint_rows(candidates),
            self.sites.select("site", "alpha", "beta"),
            ["site"],
        )
        best_matches = matches.groupBy("host").agg(
            *(F.min_by(name, "rank").alias(name) for name in ("alpha", "beta"))
        )

        @F.arrow_udf("double")
        def lower_bound_udf(alpha: pa.Array, beta: pa.Array) -> pa.Array:
            return pa.array(
                beta_quantile(alpha.to_numpy(), beta.to_numpy(), 1 - confidence)
            )

        bad_rate = F.col("alpha") / (F.col("alpha") + F.col("beta"))
        return best_matches.select(
            "host",
            bad_rate.alias("bad_rate"),
            lower_bound_udf("alpha", "beta").alias("bad_rate_floor"),
        )


def host_hierarchy(
    host: Column, public_suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> Column:
    """Return an array of the public suffix, registered domain and hostname, without user info or port.

    IP addresses have an empty suffix.
    """
    hostname = F.regexp_replace(
        F.substring_index(F.coalesce(host, F.lit("")), "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    suffix, domain = (
        F.substring_index(hostname, ".", -n_labels) for n_labels in (1, 2)
    )
    for n_labels in sorted(
        {public_suffix.count(".") + 1 for public_suffix in public_suffixes}
    ):
        candidate_suffix = F.substring_index(hostname, ".", -n_labels)
        is_public = candidate_suffix.isin(list(public_suffixes))
        suffix = F.when(is_public, candidate_suffix).otherwise(suffix)
        domain = F.when(
            is_public, F.substring_index(hostname, ".", -n_labels - 1)
        ).otherwise(domain)
    is_ip_address = hostname.rlike(r"^([0-9.]+\z|\[)")
    return F.when(is_ip_address, F.array(F.lit(""), hostname, hostname)).otherwise(
        F.array(suffix, domain, hostname)
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Approximate the quantile of each beta distribution at the given cumulative ``probability``.

    The density is integrated numerically in log-odds space, where it is smooth and unimodal for all parameter values.
    """
    alpha, beta = alpha[:, None], beta[:, None]
    scale = np.sqrt(1 / alpha + 1 / alpha**2 + 1 / beta + 1 / beta**2)
    grid = np.linspace(-10, 10, _GRID_POINTS)
    log_odds = np.log(alpha / beta) + scale * grid
    log_density = alpha * log_odds - (alpha + beta) * np.logaddexp(0, log_odds)
    mass = (
        np.exp(log_density - log_density.max(axis=1, keepdims=True))
        + np.finfo(float).eps
    )
    cumulative_mass = mass.cumsum(axis=1)
    cells_below = np.clip(
        1 + (probability * cumulative_mass[:, -1:] - cumulative_mass) / mass, 0, 1
    ).sum(axis=1)
    quantile = log_odds[:, 0] + (cells_below - 0.5) * (log_odds[:, 1] - log_odds[:, 0])
    return np.exp(-np.logaddexp(0, -quantile))


def _shrink_to_parents(
    children: DataFrame, parents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the posteriors for the sites at one level, and for an unseen site under each parent."""
    parents = parents.withColumnRenamed("site", "parent")
    children = lookup_join(
        children.withColumn("parent", _parent_site()), parents, ["parent"]
    )
    unseen_sites = parents.withColumns(
        {
            "site": _unseen_child_site(F.col("parent")),
            "pages": F.lit(0),
            "bad_pages": F.lit(0),
        }
    )

    # Subtract a site's own pages from its parent's posterior to avoid double counting.
    pages = F.col("pages")
    bad_pages = F.col("bad_pages")
    leave_one_out_total = F.col("alpha") + F.col("beta") - pages * _page_weight()
    mean = (F.col("alpha") - bad_pages * _page_weight()) / leave_one_out_total
    parent_uncertainty = 1 / (leave_one_out_total + 1)
    # Method of moments: estimate the correlation from the variance not explained by sampling noise or parent uncertainty.
    variance = mean * (1 - mean)
    excess_variance = (bad_pages - pages * mean) ** 2 / pages - variance * (
        1 + (pages - 1) * parent_uncertainty
    )
    max_excess = variance * (pages - 1) * (1 - parent_uncertainty)
    children, metrics = checkpoint_with_metrics(
        children,
        excess=F.sum(excess_variance * _page_weight()),
        room=F.sum(max_excess * _page_weight()),
    )
    correlation = (
        min(max(metrics["excess"] / metrics["room"], LEAST_LIKENESS), MOST_LIKENESS)
        if metrics["room"]
        else MOST_LIKENESS
    )

    strength = 1 / (correlation + (1 - correlation) * parent_uncertainty) - 1
    return _compute_posterior(children, mean, strength), _compute_posterior(
        unseen_sites, mean, strength
    )


def _compute_posterior(sites: DataFrame, mean: Column, strength: Column) -> DataFrame:
    alpha = mean * strength + F.col("bad_pages")
    beta = (1 - mean) * strength + (F.col("pages") - F.col("bad_pages"))
    return sites.select("site", alpha.alias("alpha"), beta.alias("beta"))


def _pool_counts(sites: DataFrame, site: Column, weight: Column) -> DataFrame:
    return sites.groupBy(site.alias("site")).agg(*_weighted_page_totals(weight))


def _weighted_page_totals(weight: Column) -> list[Column]:
    return [
        F.coalesce(F.sum(F.col(name) * weight), F.lit(0.0)).alias(name)
        for name in ("pages", "bad_pages")
    ]


def _page_weight() -> Column:
    """Return the per-page weight that caps a site's effective sample size when pooling across sites."""
    return MAX_EFFECTIVE_PAGES / (MAX_EFFECTIVE_PAGES + F.col("pages") - 1)


def _parent_site() -> Column:
    return F.slice("site", 1, F.size("site") - 1)


def _unseen_child_site(parent: Column) -> Column:
    return F.array_append(parent, F.lit(None).cast("string"))
