"""Least squares of least norm, from sums that Spark makes in one pass over the rows.

Design columns may depend on one another: experience may always be age less 20, or a department may
employ one gender only. Many coefficients then fit equally well, and an iterative solver returns an
arbitrary one of them. Here the answer is defined: the one with the smallest sum of squares.

Only sums by category leave Spark. What is solved on the driver is a matrix with a row and a column
for each design term.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Directions with less than this share of a typical column's variance count as not there.
TOLERANCE = 1e-10


def _normal_sums(rows: DataFrame, numeric: list[str], categorical: list[str], label: str):
    """Terms, and centred sums of products of their columns with one another and with the label.

    Numbers are centred and scaled before they are summed, which keeps small columns exact beside
    salaries. Returns terms, means, scales, products, products with the label, and the label's mean.
    """
    columns = [*numeric, label]
    found = rows.agg(
        F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{k}{i}") for i, c in enumerate(columns) for k, f in (("m", F.avg), ("s", F.stddev_pop), ("lo", F.min), ("hi", F.max))]
    ).first()
    n = found["n"]
    if not n:
        raise ValueError("least squares need at least one row")
    flat = [found[f"lo{i}"] == found[f"hi{i}"] for i in range(len(columns))]
    mean = np.array([found[f"lo{i}"] if flat[i] else found[f"m{i}"] for i in range(len(columns))], float)
    scale = np.array([1.0 if flat[i] else found[f"s{i}"] for i in range(len(columns))], float)
    z = [(F.col(c).cast("double") - float(m)) / float(s) for c, m, s in zip(columns, mean, scale, strict=True)]
    pairs = [(i, j) for i in range(len(z)) for j in range(i + 1)]
    groups = rows.groupBy(*categorical).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"z{i}") for i, c in enumerate(z)],
        *[F.sum(z[i] * z[j]).alias(f"p{i}_{j}") for i, j in pairs],
    ).collect()  # one row for each combination of categories
    slots = {}
    for c in categorical:
        for value in sorted({g[c] for g in groups})[1:]:
            slots[c, value] = len(numeric) + len(slots)
    size = len(numeric) + len(slots)
    own = [*range(len(numeric)), size]  # the label comes last
    products, sums = np.zeros((size + 1, size + 1)), np.zeros(size + 1)
    for g in groups:
        part = np.array([g[f"z{i}"] for i in range(len(z))])
        sums[own] += part
        for i, j in pairs:
            products[own[i], own[j]] += g[f"p{i}_{j}"]
        inside = [slots[c, g[c]] for c in categorical if (c, g[c]) in slots]
        for k in inside:
            sums[k] += g["n"]
            products[k, own] += part
            products[k, inside] += g["n"]
    lower = np.tril(products)
    lower[size, len(numeric) : size] = products[len(numeric) : size, size]
    products = lower + np.tril(lower, -1).T
    products -= np.outer(sums, sums) / n
    share = sums[len(numeric) : size] / n
    terms = [*numeric, *[f"{c}={value}" for c, value in slots]]
    means = np.r_[mean[:-1] + scale[:-1] * sums[: len(numeric)] / n, share]
    scales = np.r_[scale[:-1], np.ones(len(slots))]
    return terms, means, scales, products[:size, :size], products[:size, size] * scale[-1], mean[-1] + scale[-1] * sums[size] / n


def fit_least_squares(rows: DataFrame, numeric: list[str], categorical: list[str], label: str) -> list[tuple[str, float]]:
    """Terms and coefficients that fit ``label`` best, of all that do those of least Euclidean norm.

    Terms: ``intercept``, the numeric columns as they are, and for each category but the smallest of
    its column an indicator ``column=value``. Nothing may be null. Constant columns share the intercept.
    """
    terms, mean, scale, products, with_label, label_mean = _normal_sums(rows, numeric, categorical, label)
    size = np.sqrt(np.maximum(np.diag(products), 0))
    flat = size <= TOLERANCE * np.maximum(np.abs(mean), 1)
    size = np.where(flat, 1, size)
    values, vectors = np.linalg.eigh(np.where(flat[:, None] | flat, 0, products / np.outer(size, size)))
    kept = values > TOLERANCE
    v = vectors[:, kept]
    best = v @ ((v.T @ np.where(flat, 0, with_label / size)) / values[kept]) / (size * scale)
    free = vectors[:, ~kept] / (size * scale)[:, None]  # directions that change no prediction
    whole = np.r_[label_mean - mean @ best, best]
    free = np.vstack([-mean @ free, free])
    if free.shape[1]:
        basis, _ = np.linalg.qr(free / np.linalg.norm(free, axis=0))
        whole -= basis @ (basis.T @ whole)
    return list(zip(["intercept", *terms], whole.tolist(), strict=True))
