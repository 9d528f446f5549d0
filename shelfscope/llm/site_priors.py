"""Hierarchical empirical Bayes rates for hosts and their paths, computed by grouped aggregation.

A host's prior is centred on the corpus rate, and a path's prior on its host's rate. Prior strengths
are estimated from the between-group variance by the method of moments. Small sites shrink towards
their parent, large sites are dominated by their own data, and a level has no effect if its groups
do not differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.scratch import stage

_WEAKEST, _STRONGEST = 2.0, 1e9


def url_host(url: Column) -> Column:
    """Return the lowercase host without a leading ``www.``, or null for an invalid URL."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory in a URL's path, or '' if there is none."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def with_site_rates(rows: DataFrame, prob_cols: Sequence[str]) -> DataFrame:
    """Add the posterior means ``<column>_host`` and ``<column>_path`` for each probability column.

    ``rows`` must have non-null ``host`` and ``path`` columns and is scanned twice. Each row's own
    probability is excluded from its rates (leave-one-out). Sites are pre-aggregated map-side, and
    both joins have materialised inputs on each side, so adaptive execution can split skewed sites.
    """
    sums = [F.sum(name).alias(f"{name}_sum") for name in prob_cols]
    sums_of_squares = [
        F.sum(F.col(name) ** 2).alias(f"{name}_squares") for name in prob_cols
    ]
    path_agg = rows.groupBy("host", "path").agg(
        F.count("*").alias("n"), *sums, *sums_of_squares
    )
    path_stats = stage(path_agg, "paths")
    host_sums = [F.sum(f"{name}_sum").alias(f"{name}_host_sum") for name in prob_cols]
    host_stats = stage(
        path_stats.groupBy("host").agg(F.sum("n").alias("host_n"), *host_sums), "hosts"
    )
    site_stats = stage(path_stats.join(host_stats, "host"), "sites")
    moments = site_stats.agg(
        *(_anova_moments(name).alias(name) for name in prob_cols)
    ).first()

    rates = {}
    for name in prob_cols:
        global_rate, host_strength, path_strength = _estimate_prior(
            **moments[name].asDict()
        )
        host_rate = _leave_one_out_mean(
            name, f"{name}_host_sum", "host_n", F.lit(global_rate), host_strength
        )
        rates[f"{name}_host"] = host_rate
        rates[f"{name}_path"] = _leave_one_out_mean(
            name, f"{name}_sum", "n", host_rate, path_strength
        )
    return (
        rows.join(site_stats, ["host", "path"])
        .withColumns(rates)
        .select(*rows.columns, *rates)
    )


def _leave_one_out_mean(
    value: str, total: str, count: str, prior_mean: Column, prior_strength: float
) -> Column:
    return (F.col(total) - F.col(value) + prior_strength * prior_mean) / (
        F.col(count) - 1 + prior_strength
    )


def _anova_moments(name: str) -> Column:
    """Aggregate the per-path statistics into the sums needed for a nested ANOVA."""
    n = F.col("n").cast("double")
    host_n = F.col("host_n")
    total = F.col(f"{name}_sum")
    terms = {
        "rows": n,
        "paths": F.lit(1.0),
        "hosts": n / host_n,
        "total": total,
        "row_squares": F.col(f"{name}_squares"),
        "path_squares": total**2 / n,
        "host_squares": total * F.col(f"{name}_host_sum") / host_n,
        "path_sizes_in_hosts": n**2 / host_n,
        "path_sizes": n**2,
        "host_sizes": n * host_n,
    }
    return F.struct(
        *(F.coalesce(F.sum(t), F.lit(0.0)).alias(key) for key, t in terms.items())
    )


def _estimate_prior(
    rows: float,
    paths: float,
    hosts: float,
    total: float,
    row_squares: float,
    path_squares: float,
    host_squares: float,
    path_sizes_in_hosts: float,
    path_sizes: float,
    host_sizes: float,
) -> tuple[float, float, float]:
    """Return the global rate and the host and path prior strengths, as pseudo-counts of rows."""

    def clamped_ratio(numerator: float, denominator: float) -> float:
        return max(numerator, 0.0) / denominator if denominator > 1e-6 else 0.0

    residual_var = clamped_ratio(row_squares - path_squares, rows - paths)
    path_var = clamped_ratio(
        path_squares - host_squares - (paths - hosts) * residual_var,
        rows - path_sizes_in_hosts,
    )
    explained = (hosts - 1) * residual_var + (
        path_sizes_in_hosts - clamped_ratio(path_sizes, rows)
    ) * path_var
    host_var = clamped_ratio(
        host_squares - clamped_ratio(total**2, rows) - explained,
        rows - clamped_ratio(host_sizes, rows),
    )

    def prior_strength(within_var: float, between_var: float) -> float:
        return (
            min(max(within_var / between_var, _WEAKEST), _STRONGEST)
            if between_var > 1e-12
            else _STRONGEST
        )

    global_rate = (total + 0.5) / (rows + 1)
    return (
        global_rate,
        prior_strength(residual_var + path_var, host_var),
        prior_strength(residual_var, path_var),
    )
