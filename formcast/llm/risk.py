"""Per-stratum cutoff selection with a certified bound on the false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). Within a stratum, cutoffs are tested from
most to least lenient with an exact binomial bound, stopping at the first failure. Fixed-sequence
testing needs no correction for the number of cutoffs. A Bonferroni correction is applied across
strata, so the guarantee holds for all of them simultaneously, whichever certified cutoffs are
selected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from formcast.llm.tasks import ship_library
from formcast.session import checkpoint

CUTOFF_SCHEMA = (
    "stratum string, cutoff double, risk_bound double, n_clean bigint, n_clean_rejected bigint,"
    " n_poor bigint, n_poor_rejected bigint"
)


@dataclass(frozen=True)
class RiskConstraint:
    """Limits every stratum's false rejection rate to ``false_rejection`` at level ``confidence``.

    Strata with fewer than ``min_clean`` clean examples have too little statistical power on their
    own. They are merged into one pooled stratum, along with examples whose stratum is null.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    min_clean: int = 150


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which ``P(X <= events) = alpha``."""
    if events >= trials:
        return 1.0
    low, high = events / trials, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _binomial_cdf(events, trials, mid) > alpha else (low, mid)
        )
    return high


def certify_cutoffs(
    holdout: DataFrame, candidates: Sequence[float], constraint: RiskConstraint
) -> DataFrame:
    """Select, for each stratum, the certified cutoff with the fewest misclassifications.

    ``holdout`` has ``stratum``, ``score`` and ``clean``, and must not have been used to fit the
    scores. Examples scoring above the cutoff are rejected. The pooled stratum has a null key. The
    cutoff is infinite if no candidate is certified or none reduces misclassifications. Ties go to
    the more lenient cutoff.
    """
    candidates = sorted(candidates, reverse=True)
    n_passed = sum((col("score") <= cutoff).cast("int") for cutoff in candidates)
    histogram = holdout.groupBy("stratum", n_passed.alias("passed")).agg(
        count_if("clean").alias("n_clean"), count_if(~col("clean")).alias("n_poor")
    )
    has_min_clean = (
        F.sum("n_clean").over(Window.partitionBy("stratum")) >= constraint.min_clean
    )
    histogram = checkpoint(
        histogram.withColumn("stratum", when(has_min_clean, col("stratum")))
        .groupBy("stratum", "passed")
        .agg(F.sum("n_clean").alias("n_clean"), F.sum("n_poor").alias("n_poor"))
    )
    alpha = (1 - constraint.confidence) / max(
        histogram.select("stratum").distinct().count(), 1
    )

    def select_stratum_cutoff(group: pa.Table) -> pa.Table:
        best = _select_best_cutoff(
            group.to_pylist(), candidates, constraint.false_rejection, alpha
        )
        return pa.Table.from_pylist([best]).add_column(
            0, "stratum", group["stratum"][:1]
        )

    ship_library(holdout.sparkSession)
    return histogram.groupBy("stratum").applyInArrow(
        select_stratum_cutoff, CUTOFF_SCHEMA
    )


def _select_best_cutoff(
    histogram: list[dict], candidates: Sequence[float], max_rate: float, alpha: float
) -> dict:
    def count_rejected(column: str, step: int) -> int:
        return sum(row[column] for row in histogram if row["passed"] <= step)

    n_clean = count_rejected("n_clean", len(candidates))
    n_poor = count_rejected("n_poor", len(candidates))
    certified = [(math.inf, 0.0, 0, 0)]
    for step, cutoff in enumerate(candidates):
        n_clean_rejected = count_rejected("n_clean", step)
        bound = binomial_upper_bound(n_clean_rejected, n_clean, alpha)
        if bound > max_rate:
            break
        certified.append(
            (float(cutoff), bound, n_clean_rejected, count_rejected("n_poor", step))
        )
    cutoff, bound, n_clean_rejected, n_poor_rejected = min(
        certified, key=lambda option: option[2] - option[3]
    )
    return {
        "cutoff": cutoff,
        "risk_bound": bound,
        "n_clean": n_clean,
        "n_clean_rejected": n_clean_rejected,
        "n_poor": n_poor,
        "n_poor_rejected": n_poor_rejected,
    }


def _binomial_cdf(events: int, trials: int, rate: float) -> float:
    """Return ``P(X <= events)`` for ``events`` below the mean, summing from the largest term."""
    log_comb = (
        math.lgamma(trials + 1)
        - math.lgamma(events + 1)
        - math.lgamma(trials - events + 1)
    )
    total = term = math.exp(
        log_comb + events * math.log(rate) + (trials - events) * math.log1p(-rate)
    )
    while events and term > total * 1e-17:
        term *= events / (trials - events + 1) * (1 - rate) / rate
        total += term
        events -= 1
    return total
