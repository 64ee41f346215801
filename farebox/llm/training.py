"""Shared training utilities for corpus models: holdout split, bounded sampling and optimizers."""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.frames import join_lookup, persisted
from farebox.llm import arrays, batches


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and text bytes in a training sample. Scoring still covers every row."""

    rows: int = 4000
    text_bytes: int = 16 * 1024 * 1024


def is_held_out() -> Column:
    """Flag the 25% of documents held out for testing. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def sample_keys(
    df: DataFrame, key: str, limit: int, stratify_by: str | None = None
) -> DataFrame:
    """Sample up to `limit` distinct non-null keys by lowest `draw`, roughly balancing strata."""
    keys = (
        df.filter(F.col(key).isNotNull())
        .select(key, *filter(None, [stratify_by]))
        .distinct()
    )
    sort_key = F.shiftrightunsigned(F.xxhash64(key), 11).cast("double")
    if stratify_by:
        keys = join_lookup(keys, df.groupBy(stratify_by).count(), [stratify_by])
        sort_key *= F.col("count")
    candidates = keys.withColumn("draw", sort_key).drop("count")
    return candidates.orderBy(*reversed(candidates.columns)).limit(limit)


def collect_bounded_sample(
    df: DataFrame, keys: DataFrame, limits: SampleLimits, text: str = "text"
) -> pa.RecordBatch:
    """Collect one full row per key from `sample_keys`, in sample order, up to the byte limit.

    Texts larger than 1/8 of the byte limit are skipped. The result is independent of partitioning.
    """
    text_size = F.coalesce(F.octet_length(text), F.lit(0))
    join_keys = [name for name in keys.columns if name in df.columns]
    matched = df.filter(8 * text_size <= limits.text_bytes).join(
        F.broadcast(keys), join_keys
    )
    min_row = F.min(F.struct(*matched.drop("draw").columns)).alias("row")
    with persisted(
        matched.groupBy("draw").agg(min_row).select("draw", "row.*")
    ) as sample:
        sizes = sorted(sample.select("draw", text_size).collect())
        cumulative_bytes = accumulate(row[1] for row in sizes)
        n_rows = sum(total <= limits.text_bytes for total in cumulative_bytes)
        table = sample.filter(
            F.col("draw") <= (sizes[n_rows - 1].draw if n_rows else -1)
        ).toArrow()
    sorted_batch = batches.to_batch(table.sort_by("draw"), table.schema)
    return pa.record_batch(
        list(map(batches.readable, sorted_batch.columns)), schema=table.schema
    )


class Adam:
    """Adam optimizer with decoupled weight decay (AdamW). Updates the given arrays in place."""

    def __init__(self, weights: list[np.ndarray], weight_decay: float = 0.0):
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]

    def step(self, gradients: list[np.ndarray], lr: float) -> None:
        self._steps += 1
        step_size = lr * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            self._weights, gradients, self._moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            param -= (
                step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
                + lr * self._decay * param
            )


def fit_logistic_weights(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Minimize the mean log loss plus `l2_penalty` / 2 times the squared distance from `prior`."""

    def objective(weights: np.ndarray) -> float:
        logits = features @ weights
        loss = np.mean(np.logaddexp(0, logits) - labels * logits)
        return loss + l2_penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    while len(labels):
        probs = arrays.sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) / len(labels) + l2_penalty * (
            weights - prior
        )
        hessian = (features.T * (probs * (1 - probs))) @ features / len(labels)
        newton_step = np.linalg.solve(
            hessian + l2_penalty * np.eye(len(prior)), gradient
        )
        candidate = min(
            (weights - newton_step / 4**damping for damping in range(5)), key=objective
        )
        if not objective(candidate) < objective(weights) - 1e-9:
            break
        weights = candidate
    return weights
