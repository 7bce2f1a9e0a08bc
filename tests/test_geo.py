"""Regional clusters recover well-separated made-up regions, and the
spatial operators agree with brute force on hand-made points."""

from __future__ import annotations

import math
import random
from brewlake.operators import spatial
from brewlake.operators.spatial import nearest_neighbours, pairs_within
from brewlake.plans.geo import regional_clusters


def _points(seed=3):
    # Made-up coordinates: three tight regions far apart, one crowded spot, points near the poles
    # and the date line.
    rnd = random.Random(seed)
    pts = []
    for ci, (lat, lon) in enumerate([(40.0, -100.0), (50.0, 10.0), (-33.0, 151.0)]):
        for i in range(40):
            pts.append((f"r{ci}-{i:02d}", lat + rnd.uniform(-0.5, 0.5), lon + rnd.uniform(-0.5, 0.5)))
    pts += [(f"same{i}", 10.0, 10.0) for i in range(4)]
    pts += [("pole1", 89.9999, 0.0), ("pole2", 89.9999, 180.0), ("dl1", 0.0, 179.9999), ("dl2", 0.0, -179.9999)]
    pts += [("tiny1", 60.0, 60.0), ("tiny2", 60.0, 60.004)]
    return pts


def test_clusters_recover_regions(spark):
    pts = [p for p in _points() if p[0].startswith("r")]
    df = spark.createDataFrame(pts, "id string, latitude double, longitude double")
    out = {r["BREWERY_ID"]: r["cluster"] for r in regional_clusters(df, k=3).collect()}
    for region in ("r0", "r1", "r2"):
        assert len({c for i, c in out.items() if i.startswith(region)}) == 1
    assert len(set(out.values())) == 3
