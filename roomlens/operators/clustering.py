"""Broadcast profiles: per-minute rates, min-max scaling, k-means, PCA.

Each room's broadcasts form one small data set (one row per broadcast day),
and rooms are independent. Scaling, centre assignment, costs and chart data
are column expressions and joins. Model fitting (k-means, PCA) runs per room
with ``applyInPandas``: every room is a separate small fit, so one plan fits
all rooms in parallel instead of looping over rooms on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ("f_messages", "f_growth", "f_revenue", "f_chatters", "f_heat")
RATE_SOURCES = ("messages_per_min", "growth_per_min", "revenue_per_min", "chatters", "median_heat")

K = 5
MAX_ITER = 50
TOL = 1e-5
SEED = 42


def per_minute_rates(summary: DataFrame, ids: Sequence[str] = ("room_id", "day", "label")) -> DataFrame:
    """Messages, growth and revenue per minute on air; chatters and median heat unchanged."""
    minutes = F.col("minutes").cast("double")

    def rate(c: str):
        return F.when(minutes.isNotNull() & (minutes != 0), F.try_divide(F.col(c).cast("double"), minutes))

    return summary.select(*ids, rate("messages").alias("messages_per_min"),
                          rate("follower_growth").alias("growth_per_min"),
                          rate("revenue").alias("revenue_per_min"),
                          F.col("chatters").cast("double").alias("chatters"),
                          F.col("median_heat").cast("double").alias("median_heat"))


def scaled_features(rates: DataFrame, group: Sequence[str] = ("room_id",),
                    ids: Sequence[str] = ("day", "label")) -> DataFrame:
    """Min-max scale the five features per group; a constant feature scales to 0."""
    complete = rates
    for c in RATE_SOURCES:
        complete = complete.filter(F.col(c).isNotNull())
    w = Window.partitionBy(*group)
    cols = []
    for src, name in zip(RATE_SOURCES, FEATURES):
        lo, hi = F.min(src).over(w), F.max(src).over(w)
        cols.append(F.when(hi > lo, (F.col(src) - lo) / (hi - lo)).otherwise(F.lit(0.0)).alias(name))
    return complete.select(*group, *ids, *cols)


def standin_centers(features: DataFrame, group: Sequence[str] = ("room_id",), order: str = "day",
                    k: int = K) -> DataFrame:
    """The feature vectors of each group's first k rows by ``order``, numbered from 0."""
    w = Window.partitionBy(*group).orderBy(order)
    return (features.withColumn("cluster", (F.row_number().over(w) - 1).cast("int"))
            .filter(F.col("cluster") < k).select(*group, "cluster", *FEATURES))


def _center_arrays(centers: DataFrame, group: Sequence[str]) -> DataFrame:
    return centers.groupBy(*group).agg(
        F.collect_list(F.struct("cluster", F.array(*FEATURES).alias("v"))).alias("_centers"))


def assign_clusters(features: DataFrame, centers: DataFrame, group: Sequence[str] = ("room_id",)) -> DataFrame:
    """Nearest centre of the row's group (ties to the smaller number) and its squared distance."""
    point = F.array(*FEATURES)
    dist = F.transform("_centers", lambda c: F.struct(
        F.aggregate(F.zip_with(c["v"], point, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
        .alias("d"), c["cluster"].alias("cluster")))
    best = F.array_min(dist)
    return (features.join(_center_arrays(centers, group), list(group))
            .withColumn("_best", best)
            .withColumn("cluster", F.col("_best.cluster"))
            .withColumn("distance", F.col("_best.d"))
            .drop("_centers", "_best"))


def clustering_cost(assigned: DataFrame, group: Sequence[str] = ("room_id",)) -> DataFrame:
    return assigned.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), F.sum("distance").alias("cost"))


def _pairs():
    return [(i, j) for i in range(len(FEATURES)) for j in range(i + 1, len(FEATURES))]


def _pair_rows():
    return F.array(*[F.struct(F.lit(f"{FEATURES[i]}/{FEATURES[j]}").alias("pair"),
                              F.col(FEATURES[i]).alias("x"), F.col(FEATURES[j]).alias("y"))
                     for i, j in _pairs()])


def feature_pairs(assigned: DataFrame, centers: DataFrame, group: Sequence[str] = ("room_id",)) -> DataFrame:
    """Scatter data for the ten feature pairs: one row per point and pair, one per centre and pair."""
    points = assigned.select(*group, F.lit("point").alias("kind"), "day", "cluster",
                             F.inline(_pair_rows()))
    cents = centers.select(*group, F.lit("centre").alias("kind"), F.lit(None).cast("date").alias("day"),
                           "cluster", F.inline(_pair_rows()))
    return points.unionByName(cents)


def cluster_profiles(centers: DataFrame, group: Sequence[str] = ("room_id",)) -> DataFrame:
    """Radar data: each centre's five values with angle 2*pi*i/5."""
    n = len(FEATURES)
    items = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(name).alias("feature"), F.col(name).alias("value"),
                               F.lit(2 * math.pi * i / n).alias("angle")) for i, name in enumerate(FEATURES)])
    return centers.select(*group, "cluster", F.inline(items)).select(
        *group, "cluster", F.col("i").cast("int").alias("i"), "feature", "value", "angle")


def lloyd(x: np.ndarray, k: int, max_iter: int = MAX_ITER, tol: float = TOL, seed: int = SEED):
    """k-means on a small matrix: k-means++ start on distinct rows, Lloyd steps until stable.

    Returns (labels, centres, iterations). Empty clusters are re-seeded with
    the point farthest from its centre.
    """
    rng = np.random.default_rng(seed)
    uniq = np.unique(x, axis=0)
    k = min(k, len(uniq))
    centres = [uniq[rng.integers(len(uniq))]]
    while len(centres) < k:
        d2 = ((uniq[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(-1).min(1)
        centres.append(uniq[rng.choice(len(uniq), p=d2 / d2.sum())])
    c = np.array(centres, dtype=float)
    labels = None
    it = 0
    for it in range(1, max_iter + 1):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        new = d.argmin(1)
        for j in range(k):
            if not (new == j).any():
                far = d[np.arange(len(x)), new].argmax()
                new[far] = j
        moved = np.array([x[new == j].mean(0) for j in range(k)])
        shift = np.abs(moved - c).max()
        c = moved
        stable = labels is not None and (new == labels).all()
        labels = new
        if stable or shift <= tol and (((x[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1) == labels).all():
            break
    # Number clusters by sorted centre.
    order = sorted(range(k), key=lambda j: tuple(c[j]))
    remap = np.empty(k, dtype=int)
    remap[order] = np.arange(k)
    return remap[labels], c[order], it


def fit_kmeans(features: DataFrame, group: Sequence[str], ids: Sequence[str], k: int = K,
               max_iter: int = MAX_ITER, tol: float = TOL, seed: int = SEED, restarts: int = 1) -> DataFrame:
    """Fit one k-means per group; rows of kind 'point' (with ids) and 'centre' (with size).

    With ``restarts`` > 1, fits from seeds ``seed, seed+1, ...`` and keeps the lowest cost.
    """
    group, ids = list(group), list(ids)
    schema_fields = [f for f in features.schema.fields if f.name in group + ids]
    type_of = {f.name: f.dataType.simpleString() for f in schema_fields}
    schema = ", ".join(
        [f"kind string"] + [f"{c} {type_of[c]}" for c in group + ids]
        + ["cluster int"] + [f"{c} double" for c in FEATURES]
        + ["size bigint", "cost double", "iterations int"])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ids, kind="stable").reset_index(drop=True)
        x = pdf[list(FEATURES)].to_numpy(dtype=float)
        best = None
        for r in range(max(1, restarts)):
            labels, centres, iters = lloyd(x, k, max_iter, tol, seed + r)
            cost = float(((x - centres[labels]) ** 2).sum())
            if best is None or cost < best[3]:
                best = (labels, centres, iters, cost)
        labels, centres, iters, cost = best
        pts = pdf[group + ids].copy()
        pts.insert(0, "kind", "point")
        pts["cluster"] = labels.astype("int32")
        for c in FEATURES:
            pts[c] = pdf[c].to_numpy(dtype=float)
        pts["size"] = None
        cen = pd.DataFrame(centres, columns=list(FEATURES))
        for g in group:
            cen[g] = pdf[g].iloc[0]
        for i in ids:
            cen[i] = None
        cen["kind"] = "centre"
        cen["cluster"] = np.arange(len(centres), dtype="int32")
        cen["size"] = np.bincount(labels, minlength=len(centres)).astype("int64")
        out = pd.concat([pts, cen[pts.columns]], ignore_index=True)
        out["cost"] = cost
        out["iterations"] = int(iters)
        return out

    return features.select(*group, *ids, *FEATURES).groupBy(*group).applyInPandas(fit, schema)


def pca_projection(features: DataFrame, group: Sequence[str] = ("room_id",), ids: Sequence[str] = ("day",),
                   components: int = 2) -> DataFrame:
    """Project each group's centred features on its leading principal components."""
    group, ids = list(group), list(ids)
    types = {f.name: f.dataType.simpleString() for f in features.schema.fields}
    schema = ", ".join([f"{c} {types[c]}" for c in group + ids] + [f"pc{i + 1} double" for i in range(components)])

    def project(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[list(FEATURES)].to_numpy(dtype=float)
        xc = x - x.mean(0)
        out = pdf[group + ids].copy()
        if len(x) < 2:
            for i in range(components):
                out[f"pc{i + 1}"] = 0.0
            return out
        vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
        order = np.argsort(-vals, kind="stable")
        for i in range(components):
            v = vecs[:, order[i]]
            j = int(np.argmax(np.abs(v)))
            if v[j] < 0:
                v = -v
            out[f"pc{i + 1}"] = xc @ v
        return out

    return features.select(*group, *ids, *FEATURES).groupBy(*group).applyInPandas(project, schema)


