import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epochwise.functions.keyed import u_value
from epochwise.plans import imaging as ig
from epochwise.sources.images import MOST_VALUES, _decode
from tests.oracle import assert_matches

CASES = [
    ("image_ingest", ig.image_ingest, ig.IMAGE_INGEST_SQL, ["image_id"]),
    ("shuffle_rows", ig.shuffle_rows, ig.SHUFFLE_ROWS_SQL, ["image_id"]),
    ("split_random", ig.split_random, ig.SPLIT_RANDOM_SQL, ["image_id"]),
    ("sample_stratified", ig.sample_stratified, ig.SAMPLE_STRATIFIED_SQL, ["image_id"]),
    ("concat_offset_labels", ig.concat_offset_labels, ig.CONCAT_OFFSET_LABELS_SQL, ["source", "image_id"]),
    ("assign_batches", ig.assign_batches, ig.ASSIGN_BATCHES_SQL, ["epoch", "image_id"]),
    ("class_distribution", ig.class_distribution, ig.CLASS_DISTRIBUTION_SQL, ["dataset", "split", "label"]),
    ("image_normalize", ig.image_normalize, ig.IMAGE_NORMALIZE_SQL, ["image_id"]),
    ("image_flip", ig.image_flip, ig.IMAGE_FLIP_SQL, ["image_id"]),
    ("image_pad_crop", ig.image_pad_crop, ig.IMAGE_PAD_CROP_SQL, ["image_id"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, where, name, fn, sql, key):
    base = request.getfixturevalue(where)
    assert_matches(fn(spark, base), sql, base, key, tol=1e-12)


@pytest.fixture(scope="module")
def images(spark, sf_mid):
    rows = {}
    for r in ig.decoded(spark, sf_mid).collect():
        rows[r["image_id"]] = (r, np.array(r["data"]).reshape(r["channels"], r["height"], r["width"]))
    return rows


def bilinear_np(img, oh, ow):
    c, h, w = img.shape
    out = np.zeros((c, oh, ow))
    for y in range(oh):
        sy = min(max((y + 0.5) * h / oh - 0.5, 0.0), h - 1)
        y0 = int(np.floor(sy)); y1 = min(y0 + 1, h - 1); fy = sy - y0
        for x in range(ow):
            sx = min(max((x + 0.5) * w / ow - 0.5, 0.0), w - 1)
            x0 = int(np.floor(sx)); x1 = min(x0 + 1, w - 1); fx = sx - x0
            out[:, y, x] = ((1 - fy) * ((1 - fx) * img[:, y0, x0] + fx * img[:, y0, x1])
                            + fy * ((1 - fx) * img[:, y1, x0] + fx * img[:, y1, x1]))
    return out


def test_resize_matches_numpy(spark, sf_mid, images):
    for r in ig.image_resize(spark, sf_mid).collect():
        exp = bilinear_np(images[r["image_id"]][1], 32, 32)
        assert np.allclose(np.array(r["data"]).reshape(exp.shape), exp, atol=1e-12)


def test_pool_matches_numpy(spark, sf_mid, images):
    for r in ig.image_pool(spark, sf_mid).collect():
        img = images[r["image_id"]][1]
        c, h, w = img.shape
        blk = img[:, : h // 2 * 2, : w // 2 * 2].reshape(c, h // 2, 2, w // 2, 2)
        assert np.allclose(np.array(r["max_data"]), blk.max(axis=(2, 4)).ravel())
        assert np.allclose(np.array(r["avg_data"]), blk.mean(axis=(2, 4)).ravel())


def test_convolve_matches_numpy(spark, sf_mid, images):
    w = np.array([[0.1 * (2 * u_value("filter", o, a, b) - 1) for a in range(3) for b in range(3)]
                  for o in range(4)]).reshape(4, 3, 3)
    for r in ig.image_convolve(spark, sf_mid).collect():
        img = images[r["image_id"]][1][0]
        h, wd = img.shape
        p = np.pad(img, 1)
        exp = np.array([[[np.sum(w[o] * p[y:y + 3, x:x + 3]) for x in range(wd)] for y in range(h)]
                        for o in range(4)])
        assert np.allclose(np.array(r["data"]), exp.ravel(), atol=1e-12)


def test_pad_images_batches(spark, sf_mid, images):
    out = ig.pad_images(spark, sf_mid).collect()
    ids = sorted(i for i, (r, _) in images.items() if r["dataset"] == "colour")
    assert sorted(r["image_id"] for r in out) == ids
    by_id = {r["image_id"]: r for r in out}
    for k, i in enumerate(ids):
        r = by_id[i]
        batch = ids[(k // 8) * 8:(k // 8) * 8 + 8]
        hb = max(images[j][0]["height"] for j in batch)
        wb = max(images[j][0]["width"] for j in batch)
        assert (r["batch_id"], r["height"], r["width"]) == (k // 8, hb, wb)
        img = images[i][1]
        exp = np.zeros((img.shape[0], hb, wb))
        exp[:, : img.shape[1], : img.shape[2]] = img
        assert np.allclose(np.array(r["data"]), exp.ravel())


def test_mixup_and_cutmix(spark, sf_mid, images):
    mix = {r["image_id"]: r for r in ig.mixup(spark, sf_mid).collect()}
    cut = {r["image_id"]: r for r in ig.cutmix(spark, sf_mid).collect()}
    assert mix.keys() == cut.keys() and mix
    for i, r in mix.items():
        a, b = images[i][1].ravel(), images[r["partner_id"]][1].ravel()
        assert np.allclose(np.array(r["data"]), r["lam"] * a + (1 - r["lam"]) * b)
        assert r["lam"] == u_value("mixup", r["batch_id"])
        c = cut[i]
        m = np.zeros((28, 28), bool)
        m[c["y0"]:c["y1"], c["x0"]:c["x1"]] = True
        assert np.allclose(np.array(c["data"]), np.where(m.ravel(), b, a))
        assert abs(c["lam"] - (1 - m.sum() / 784)) < 1e-12


def test_cutmix_known_box():
    side, l0 = 32, 0.75
    cut = int(np.floor(side * np.sqrt(1 - l0)))
    x0, x1 = max(0, 0 - cut // 2), min(side, 0 + cut // 2)
    assert (x0, x1) == (0, 8) and 1 - (x1 - x0) ** 2 / side ** 2 == 0.9375


def test_batch_norm_matches_numpy(spark, sf_mid, images):
    out = ig.image_batch_norm(spark, sf_mid).collect()
    batches = {}
    for r in out:
        batches.setdefault(r["batch_id"], []).append(r)
    for rows in batches.values():
        x = np.stack([images[r["image_id"]][1] for r in rows])
        mean = x.mean(axis=(0, 2, 3), keepdims=True)
        var = x.var(axis=(0, 2, 3), keepdims=True)
        exp = (x - mean) / np.sqrt(var + 1e-5)
        for k, r in enumerate(rows):
            assert np.allclose(np.array(r["data"]), exp[k].ravel(), atol=1e-9)


def test_unfixed_augmentations_keep_shape_and_range(spark, sf_mid, images):
    for r in ig.image_rotate(spark, sf_mid).collect():
        img = images[r["image_id"]][1]
        assert len(r["data"]) == img.size and -10 <= r["angle"] <= 10
        assert min(r["data"]) >= 0 and max(r["data"]) <= 1
    for r in ig.image_resized_crop(spark, sf_mid).collect():
        img = images[r["image_id"]][1]
        assert len(r["data"]) == img.shape[0] * 32 * 32
        assert r["crop_h"] * r["crop_w"] >= 0.45 * img.shape[1] * img.shape[2]
    for r in ig.image_color_jitter(spark, sf_mid).collect():
        assert len(r["data"]) == 3 * 32 * 32 or len(r["data"]) == images[r["image_id"]][1].size
        assert 0.8 <= r["brightness"] <= 1.2 and min(r["data"]) >= 0 and max(r["data"]) <= 1


def test_rotate_by_zero_is_identity(spark, sf_mid):
    from epochwise.operators import images as im
    d = ig.decoded(spark, sf_mid).limit(5)
    out = d.select("data", im.rotate_nearest(F.col("data"), F.col("channels"), F.col("height"), F.col("width"),
                                             F.lit(0.0)).alias("r")).collect()
    for r in out:
        assert r["data"] == r["r"]


def test_decoding_yields_batches_of_bounded_size():
    side, n = 64, 600
    pixels = pa.array([bytes([i % 256]) * side * side for i in range(n)])
    shape = [pa.array([v] * n) for v in (side, side, 1)]
    batches = list(_decode(iter([(pixels, *shape)])))
    assert sum(map(len, batches)) == n
    assert max(len(b.values) for b in batches) <= MOST_VALUES < n * side * side
    assert [b[0].as_py() for b in (v for batch in batches for v in batch)] == [i % 256 / 255 for i in range(n)]
