import math

import numpy as np
from pyspark.sql import functions as F
from epochwise.plans import imaging as ig


def _grey(a):
    return 0.299 * a[0] + 0.587 * a[1] + 0.114 * a[2]


def _jitter_numpy(x, c, h, w, br, con, sat):
    img = np.asarray(x, dtype=float).reshape(c, h, w)
    b = np.clip(img * br, 0, 1)
    grey = _grey
    m = grey(b).mean()
    cc = np.clip(con * b + (1 - con) * m, 0, 1)
    return np.clip(sat * cc + (1 - sat) * grey(cc)[None], 0, 1).ravel()


def test_color_jitter_matches_numpy(spark, sf_mid):
    src = {r["image_id"]: r for r in ig.decoded(spark, sf_mid).filter(F.col("dataset") == "colour").collect()}
    got = ig.image_color_jitter(spark, sf_mid).collect()
    assert got and len(got) == len(src)
    for r in got:
        s = src[r["image_id"]]
        exp = _jitter_numpy(s["data"], s["channels"], s["height"], s["width"], r["brightness"], r["contrast"],
                            r["saturation"])
        assert np.allclose(r["data"], exp, atol=1e-12)


def _rotate_numpy(x, c, h, w, degrees):
    img = np.asarray(x, dtype=float).reshape(c, h, w)
    a = math.radians(degrees)
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    out = np.zeros_like(img)
    for y in range(h):
        for xx in range(w):
            sx = math.floor(math.cos(a) * (xx - cx) + math.sin(a) * (y - cy) + cx + 0.5)
            sy = math.floor(-math.sin(a) * (xx - cx) + math.cos(a) * (y - cy) + cy + 0.5)
            if 0 <= sy < h and 0 <= sx < w:
                out[:, y, xx] = img[:, sy, sx]
    return out.ravel()


def test_rotate_matches_numpy(spark, sf_mid):
    src = {r["image_id"]: r for r in ig.decoded(spark, sf_mid).filter(F.col("dataset") != "shapes").collect()}
    got = ig.image_rotate(spark, sf_mid).filter(F.col("image_id").isin(list(src))).collect()
    assert got and any(abs(r["angle"]) > 1 for r in got)
    for r in got:
        s = src[r["image_id"]]
        assert np.array_equal(r["data"], _rotate_numpy(s["data"], s["channels"], s["height"], s["width"],
                                                       r["angle"]))
