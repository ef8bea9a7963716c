"""Scaling, centre assignment, k-means and PCA."""

import datetime as dt

import numpy as np

from roomlens.operators import clustering as C

from collected import rows


def _features(spark, room_rows):
    data = []
    for room, vecs in room_rows.items():
        for i, v in enumerate(vecs):
            data.append((room, dt.date(2024, 3, 1) + dt.timedelta(days=i), f"03_{i + 1:02d}", *map(float, v)))
    return spark.createDataFrame(data, "room_id bigint, day date, label string, " +
                                 ", ".join(f"{c} double" for c in C.FEATURES))


def test_rates_and_scaling(spark):
    summary = spark.createDataFrame(
        [(1, dt.date(2024, 3, d), "x", m, 10.0, 20.0, 5.0, 7.0, mins) for d, m, mins in
         [(1, 20.0, 10.0), (2, 40.0, 10.0), (3, 60.0, 10.0), (4, 1.0, 0.0), (5, 1.0, None)]],
        "room_id bigint, day date, label string, messages double, follower_growth double, revenue double, "
        "chatters double, median_heat double, minutes double")
    rates = C.per_minute_rates(summary)
    assert rows(rates, "day", "messages_per_min")[3:] == [(dt.date(2024, 3, 4), None), (dt.date(2024, 3, 5), None)]
    got = rows(C.scaled_features(rates), "f_messages", "f_growth", "f_heat")
    assert got == [(0.0, 0.0, 0.0), (0.5, 0.0, 0.0), (1.0, 0.0, 0.0)]


def test_assignment_cost_pairs_profiles(spark):
    f = _features(spark, {1: [(0, 0, 0, 0, 0), (1, 1, 1, 1, 1), (0.1, 0, 0, 0, 0)], 2: [(0.5,) * 5]})
    centers = C.standin_centers(f)
    assigned = C.assign_clusters(f, centers)
    got = rows(assigned, "room_id", "label", "cluster", "distance")
    assert got[0][:3] == (1, "03_01", 0) and got[2][2] == 2 and got[3][2:] == (0, 0.0)
    cost = rows(C.clustering_cost(assigned), "room_id", "rows", "cost")
    assert cost == [(1, 3, 0.0), (2, 1, 0.0)]
    assert C.feature_pairs(assigned, centers).count() == (4 + 4) * 10
    prof = rows(C.cluster_profiles(centers), "room_id", "cluster", "i", "feature", "angle")
    assert prof[1][3:] == ("f_growth", 2 * np.pi / 5)


def test_planted_clusters_are_recovered(spark):
    rng = np.random.default_rng(3)
    centres = np.eye(5)
    pts = np.vstack([c + rng.normal(0, 0.01, size=(6, 5)) for c in centres])
    fit = C.fit_kmeans(_features(spark, {7: pts.tolist()}), ["room_id"], ["day"]).collect()
    points = [r for r in fit if r["kind"] == "point"]
    cents = sorted((r for r in fit if r["kind"] == "centre"), key=lambda r: r["cluster"])
    assert len(cents) == 5 and all(r["size"] == 6 for r in cents)
    labels = [r["cluster"] for r in sorted(points, key=lambda r: r["day"])]
    assert all(len(set(labels[i * 6:(i + 1) * 6])) == 1 for i in range(5))
    vec = [tuple(r[c] for c in C.FEATURES) for r in cents]
    assert vec == sorted(vec)
    x = np.array([[r[c] for c in C.FEATURES] for r in points])
    c = np.array(vec)
    lab = np.array([r["cluster"] for r in points])
    assert np.allclose(c, [x[lab == j].mean(0) for j in range(5)], atol=1e-9)
    d = ((x[:, None, :] - c[None]) ** 2).sum(-1)
    assert (d[np.arange(len(x)), lab] <= d.min(1) + 1e-9).all()


def test_fewer_distinct_vectors_than_k(spark):
    fit = C.fit_kmeans(_features(spark, {1: [(1, 0, 0, 0, 0)] * 3 + [(0, 1, 0, 0, 0)]}), ["room_id"], ["day"]).collect()
    assert sum(r["kind"] == "centre" for r in fit) == 2


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.random((12, 5))
    got = sorted(C.pca_projection(_features(spark, {1: x.tolist(), 2: [x[0].tolist()]})).collect(),
                 key=lambda r: (r["room_id"], r["day"]))
    xc = x - x.mean(0)
    _u, _s, vt = np.linalg.svd(xc, full_matrices=False)
    for k in range(2):
        v = vt[k] * np.sign(vt[k][np.argmax(np.abs(vt[k]))])
        assert np.allclose([r[f"pc{k + 1}"] for r in got[:12]], xc @ v, atol=1e-9)
    assert (got[12]["pc1"], got[12]["pc2"]) == (0.0, 0.0)
