"""Entropy balancing (Hainmueller, 2012): the most uniform sampling rates that meet token targets.

Among all capped rates that meet each source's target, those closest to uniform in relative entropy
are ``min(cap, exp(tilt + slopes . features))``, where ``tilt`` is a per-source intercept. The tilts
and slopes minimize a convex dual. Its Hessian is diagonal in the tilts, so Spark eliminates them
per source (a Schur complement), and only the small system for the slopes is solved on the driver.
"""

import warnings
from collections.abc import Sequence
from itertools import product
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.operators.broadcasting import broadcast_if_small
from tillhouse.operators.frames import materialize_with_metrics
from tillhouse.operators.joins import join_null_safe

# Tilt for a source sampled at the cap; its negation gives a sampling rate of zero.
_TILT_BOUND = 1e4


def capped_rate(cap: float, slopes: Sequence[float], features: Sequence[str]) -> Column:
    """Compute a row's capped sampling rate from its features and its source's ``tilt``."""
    return least(exp(col("tilt") + _dot(slopes, features)), lit(float(cap)))


def solve_balancing_dual(
    cells_df: DataFrame,
    sources_df: DataFrame,
    features: Sequence[str],
    cap: float,
    stiffness: float,
    tolerance: float = 1e-4,
    max_steps: int = 40,
) -> tuple[DataFrame, np.ndarray]:
    """Solve the dual by damped Newton steps; return the sources with a ``tilt``, and the slopes.

    ``cells_df`` has ``source``, ``tokens`` and the feature columns. ``sources_df`` has ``source``,
    ``source_size`` and a ``target`` that is feasible under the cap. Each feature should sum to zero
    over the sampled tokens. If the targets make that infeasible, the L2 penalty
    ``stiffness * |slopes|^2 / 2`` relaxes the feature constraints, so a solution always exists.
    """
    base_rate = try_divide("target", "source_size")
    is_capped = col("target") >= cap * col("source_size")
    initial_tilt = when(is_capped, _TILT_BOUND).otherwise(
        coalesce(F.log(base_rate), lit(-_TILT_BOUND))
    )
    accepted_df = sources_df.withColumns({"tilt": initial_tilt, "tilt_step": lit(0.0)})
    slopes = slope_step = np.zeros(len(features))
    best_dual = float("inf")
    step_size = 1.0
    ridge = stiffness * np.eye(len(features))
    for _ in range(max_steps):
        trial_tilt = col("tilt") + step_size * col("tilt_step")
        trial_df = accepted_df.select(*sources_df.columns, trial_tilt.alias("tilt"))
        trial_slopes = slopes + step_size * slope_step
        trial_df, metrics = _evaluate_dual(
            cells_df, trial_df, features, trial_slopes, cap
        )
        dual = metrics["dual"] + trial_slopes @ ridge @ trial_slopes / 2
        if dual > best_dual + 1e-10 * abs(best_dual):
            step_size /= 2
            continue
        hessian = np.reshape(
            [metrics[f"{x}_{y}"] for x, y in product(features, features)], ridge.shape
        )
        gradient = np.array([metrics[x] for x in features]) + ridge @ trial_slopes
        slopes = trial_slopes
        slope_step = -np.linalg.solve(hessian + ridge, gradient)
        residual = col("shortfall") - _dot(slope_step, [f"cross_{x}" for x in features])
        accepted_df = trial_df.withColumn(
            "tilt_step", zeroifnull(try_divide(residual, "curvature"))
        )
        best_dual, step_size = dual, 1.0
        if max([metrics["error"], *np.abs(slope_step)]) <= tolerance:
            break
    else:
        warnings.warn(
            f"Entropy balancing did not converge in {max_steps} steps.", stacklevel=2
        )
    return accepted_df.select(*sources_df.columns, "tilt"), slopes


def _dot(weights: Sequence[float], columns: Sequence[str]) -> Column:
    return sum(
        (float(weight) * col(name) for weight, name in zip(weights, columns)), lit(0.0)
    )


def _evaluate_dual(
    cells_df: DataFrame,
    sources_df: DataFrame,
    features: Sequence[str],
    slopes: np.ndarray,
    cap: float,
) -> tuple[DataFrame, dict]:
    """Compute per-source derivatives, the dual objective and the reduced system for the slopes."""
    feature_pairs = list(product(features, features))
    # Capped rates have no curvature. Adding the shortfall bounds the step until the target is met.
    shortfall = "target - sum(taken)"
    agg_exprs = {"shortfall": shortfall, "curvature": f"sum(bend) + abs({shortfall})"}
    agg_exprs |= {"dual": "sum(taken * (1 + excess)) - tilt * target"}
    agg_exprs |= {f"moment_{x}": f"sum(taken * {x})" for x in features}
    agg_exprs |= {f"cross_{x}": f"sum(bend * {x})" for x in features}
    agg_exprs |= {f"square_{x}_{y}": f"sum(bend * {x} * {y})" for x, y in feature_pairs}
    excess = greatest(col("tilt") + _dot(slopes, features) - log(cap), lit(0.0))
    source_stats_df = (
        join_null_safe(cells_df, broadcast_if_small(sources_df), ["source"])
        .withColumns(
            {
                "excess": excess,
                "taken": capped_rate(cap, slopes, features) * col("tokens"),
            }
        )
        .withColumn("bend", F.expr("if(excess > 0, 0, taken)"))
        .groupBy(*sources_df.columns)
        .agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
    )
    cross_ratios = {
        x: f"zeroifnull(try_divide(cross_{x}, curvature))" for x in features
    }
    metric_exprs = {
        "dual": "sum(dual)",
        "error": "max(abs(shortfall) / greatest(target, 1))",
    }
    metric_exprs |= {
        x: f"sum(moment_{x} + {cross_ratios[x]} * shortfall)" for x in features
    }
    metric_exprs |= {
        f"{x}_{y}": f"sum(square_{x}_{y} - {cross_ratios[x]} * cross_{y})"
        for x, y in feature_pairs
    }
    return materialize_with_metrics(
        source_stats_df,
        **{name: F.expr(f"zeroifnull({expr})") for name, expr in metric_exprs.items()},
    )
