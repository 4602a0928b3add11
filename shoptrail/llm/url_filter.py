"""URL filtering based on explicit rules and on host reputation estimated from labelled pages."""

from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from shoptrail.llm.beta import beta_quantiles
from shoptrail.llm.columns import (
    quoted_col,
    pack_columns,
    text_of,
    unpack_columns,
    with_arrow_columns,
)
from shoptrail.operators.joins import join_details
from shoptrail.operators.lookup import create_dataframe
from shoptrail.storage import materialize

ALLOW, BLOCK = "allow", "block"
# Common multi-label public suffixes. A host's last label is always treated as a suffix.
COMPOUND_SUFFIXES = frozenset("""
    ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.hk com.mx com.pl
    com.sg com.tr com.tw com.ua edu.au gov.au gov.uk ne.jp net.au net.cn or.jp org.au org.uk
    """.split())
# Prior strength as a pseudo-count of pages: minimum, maximum, and fallback when it can't be estimated from the labels.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 100.0
DEFAULT_STRENGTH = 10.0
_HOST_HIERARCHY_LEVELS = ("everything", "suffix", "domain", "site")
# About 1,000 sites per slice, since each site needs a grid of several kilobytes.
_SLICE_BYTES = 2**14
_ASCII_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """A rule that applies ``verdict`` to a host and all its subdomains, for paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII-lowercased."""
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1), _ASCII_CAPITALS, _ASCII_CAPITALS.lower()
    )


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?``, ``#`` or the end."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
    url_column: str = "url",
    bad_column: str = "is_bad",
) -> DataFrame:
    """Assign each page a ``verdict`` of ``allow`` or ``block``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked when
    its host's bad-page rate exceeds ``max_bad_rate`` at the given ``confidence``, using the lower quantile of a beta
    distribution moment-matched to the posterior. ``labelled_pages`` has a URL and a boolean label per row; see
    ``compute_host_reputation``. Also adds ``host``, ``path``, ``rule`` (null if none matches), ``bad_rate`` and
    ``bad_rate_bound``. ``pages`` is not shuffled unless there are too many hosts to broadcast.

    Large rule sets, such as public blocklists, can be passed as a DataFrame of ``verdict``, ``host`` and ``path``.

    A URL that is null or has no ``://`` gets an empty host and path, and is classified under that host. URL length
    is unlimited. Null labels are ignored, and neither labels nor pages are deduplicated. Without labels, only rules
    can block a page. Empty input returns empty output.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must be between 0 and 1")
    url = text_of(url_column)
    urls = pack_columns(pages, host=url_host(url), path=url_path(url))
    hosts = materialize(urls.select("host").distinct())
    host_labels = labelled_pages.select(
        url_host(url).alias("host"),
        quoted_col(bad_column).cast("boolean").alias("is_bad"),
    )
    sites = compute_host_reputation(
        host_labels.unionByName(hosts, allowMissingColumns=True), compound_suffixes
    )
    moments = [col("bad_rate"), col("variance")]
    compute_bounds = partial(_credible_lower_bounds, confidence)
    sites = with_arrow_columns(
        sites, moments, compute_bounds, "bad_rate_bound double", _SLICE_BYTES
    )
    sites = sites.select("site", "bad_rate", "bad_rate_bound")
    reputation = join_details(
        hosts.withColumn("site", _normalise_host(col("host"))), sites, ["site"]
    )
    classified = join_details(
        urls, reputation.join(_rules_by_host(hosts, rules), "host", "left"), ["host"]
    )

    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    classified = classified.withColumn(
        "fit",
        array_max(F.filter("rules", lambda rule: col("path").startswith(rule.path))),
    )
    classified = classified.withColumns(
        {
            "rule": col("fit.name"),
            "verdict": coalesce("fit.verdict", reputation_verdict),
        }
    )
    return unpack_columns(
        classified, "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def compute_host_reputation(
    pages: DataFrame, compound_suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Compute the posterior mean ``bad_rate`` and its ``variance`` per ``site`` from ``host`` and ``is_bad`` rows.

    A site is a host with the userinfo, port and trailing dot removed. The model is hierarchical: each rate has a
    beta prior centred on its parent's rate, from site to registered domain to public suffix to the global rate.
    Prior strength is estimated per level from all labels. The bottom-up pass down-weights each child's counts to
    their effective sample size, so one very large host can't dominate its domain. The top-down pass shrinks each
    child towards its parent's posterior, so an unlabelled host inherits its parent's estimate.
    """
    counts = pages.groupBy(_normalise_host(col("host")).alias("site")).agg(
        count("is_bad").cast("double").alias("labelled"),
        count_if("is_bad").cast("double").alias("bad"),
    )
    label_count = col("labelled")
    bad_count = col("bad")
    children = materialize(
        counts.withColumns(_extract_domain_and_suffix(col("site"), compound_suffixes))
    )
    levels = []
    for depth in range(len(_HOST_HIERARCHY_LEVELS) - 1, 0, -1):
        strength = _estimate_prior_strength(children, _HOST_HIERARCHY_LEVELS[:depth])
        levels.append((depth, children, strength))
        weight = strength / (label_count + strength)
        effective_counts = F.sum(weight * label_count).alias("labelled"), F.sum(
            weight * bad_count
        ).alias("bad")
        children = materialize(
            children.groupBy(*_HOST_HIERARCHY_LEVELS[:depth]).agg(*effective_counts)
        )

    uniform_prior = children.withColumns({"bad_rate": lit(0.5), "variance": lit(0.0)})
    posterior = _compute_posterior(uniform_prior, _HOST_HIERARCHY_LEVELS[:1], 2.0)
    for depth, children, strength in reversed(levels):
        posterior = _compute_posterior(
            join_details(children, posterior, _HOST_HIERARCHY_LEVELS[:depth]),
            _HOST_HIERARCHY_LEVELS[: depth + 1],
            strength,
        )
    return posterior


def _credible_lower_bounds(
    confidence: float, rates: pa.Array, variances: pa.Array
) -> list[np.ndarray]:
    rates = rates.to_numpy()
    concentration = rates * (1 - rates) / variances.to_numpy() - 1
    return [
        beta_quantiles(
            *np.maximum([rates * concentration, (1 - rates) * concentration], 1e-9),
            1 - confidence,
        )
    ]


def _compute_posterior(
    priors: DataFrame, keys: Sequence[str], strength: float
) -> DataFrame:
    """Compute each row's beta posterior. The variance includes the uncertainty in the prior mean."""
    concentration = col("labelled") + strength
    rate = (col("bad") + strength * col("bad_rate")) / concentration
    variance = (rate * (1 - rate) + strength**2 / concentration * col("variance")) / (
        concentration + 1
    )
    return priors.select(*keys, rate.alias("bad_rate"), variance.alias("variance"))


def _estimate_prior_strength(children: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta prior's pseudo-count by the method of moments, from the overdispersion among siblings.

    A child's weight saturates as its label count grows, so one very large host can't dominate the estimate.
    """
    label_count = col("labelled")
    child_rate = col("bad") / col("labelled")
    weight = label_count / (label_count + DEFAULT_STRENGTH)
    mean_rate = F.sum(weight * child_rate) / F.sum(weight)

    def expected_sum_of_squares(variance_factor: Column) -> Column:
        return (
            mean_rate
            * (1 - mean_rate)
            * (
                F.sum(weight * variance_factor)
                - F.sum(weight**2 * variance_factor) / F.sum(weight)
            )
        )

    sibling_groups = children.filter(label_count > 0).groupBy(*parent_keys)
    sibling_groups = sibling_groups.agg(
        (F.sum(weight * child_rate**2) - F.sum(weight) * mean_rate**2).alias(
            "observed"
        ),
        expected_sum_of_squares(1 / label_count).alias("by_chance"),
        expected_sum_of_squares(lit(1.0)).alias("at_most"),
    )
    observed = col("observed")
    expected = col("by_chance")
    maximum = col("at_most")
    excess, max_excess = sibling_groups.agg(
        F.sum(observed - expected), F.sum(maximum - expected)
    ).first()
    if max_excess is None or max_excess < 1e-6:
        return DEFAULT_STRENGTH
    return (
        min(max(max_excess / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess > 0
        else MAX_STRENGTH
    )


def _normalise_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _extract_domain_and_suffix(
    site: Column, compound_suffixes: Collection[str]
) -> dict[str, Column]:
    """Extract the registered domain and public suffix. Each IP address is its own domain under one shared suffix."""
    suffix = substring_index(site, ".", -1)
    domain = substring_index(site, ".", -2)
    for suffix_depth in sorted({name.count(".") + 1 for name in compound_suffixes}):
        candidate = substring_index(site, ".", -suffix_depth)
        is_suffix = candidate.isin(
            sorted(
                name
                for name in compound_suffixes
                if name.count(".") + 1 == suffix_depth
            )
        )
        suffix = when(is_suffix, candidate).otherwise(suffix)
        domain = when(
            is_suffix, substring_index(site, ".", -suffix_depth - 1)
        ).otherwise(domain)
    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])$")
    return {
        "everything": lit(0),
        "suffix": when(is_ip_address, "(address)").otherwise(suffix),
        "domain": when(is_ip_address, site).otherwise(domain),
    }


def _rules_by_host(hosts: DataFrame, rules: Sequence[UrlRule] | DataFrame) -> DataFrame:
    """Collect the ``rules`` matching each host or its parent domains as structs; the maximum takes precedence."""
    if not isinstance(rules, DataFrame):
        rules = create_dataframe(
            hosts.sparkSession, rules, "verdict string, host string, path string"
        )
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & col("host").isNotNull()
        & col("path").isNotNull()
    )
    max_depth, invalid_count = rules.agg(
        F.max(size(split("host", r"\."))), count("*") - count_if(is_valid)
    ).first()
    if invalid_count:
        raise ValueError(
            f"each rule needs a host, a path and the verdict {ALLOW!r} or {BLOCK!r}"
        )
    host_suffixes = array(
        *(
            substring_index("host", ".", -depth)
            for depth in range(1, (max_depth or 1) + 1)
        )
    )
    name = concat("host", "path")
    rule = struct(length(name).alias("length"), "verdict", name.alias("name"), "path")
    return (
        hosts.withColumn("ending", explode(array_distinct(host_suffixes)))
        .join(rules.select(col("host").alias("ending"), rule.alias("rule")), "ending")
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )
