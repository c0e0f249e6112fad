"""The augmentation chain and mixed batches against a version that works pixel by pixel."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from epochwise.functions.keyed import u_value
from epochwise.plans import imaging


def one_image(pixels, height, width, image, epoch):
    def draw(tag):
        return u_value(tag, image, epoch)
    x = np.zeros((3, 32, 32))
    for r in range(min(height, 32)):
        for c in range(min(width, 32)):
            x[:, r, c] = [pixels[(r * width + c) * 3 + k] / 255 for k in range(3)]
    if draw("flip") < 0.5:
        x = x[:, :, ::-1]
    a = math.radians(30 * draw("rotate") - 15)
    oy, ox = math.floor(draw("crop_y") * 9) - 4, math.floor(draw("crop_x") * 9) - 4
    turned, moved = np.zeros_like(x), np.zeros_like(x)
    for r in range(32):
        for c in range(32):
            across, down = c - 15.5, r - 15.5
            row = math.floor(16 + across * math.sin(a) + down * math.cos(a))
            column = math.floor(16 + across * math.cos(a) - down * math.sin(a))
            if 0 <= row < 32 and 0 <= column < 32:
                turned[:, r, c] = x[:, row, column]
    for r in range(32):
        for c in range(32):
            if 0 <= r + oy < 32 and 0 <= c + ox < 32:
                moved[:, r, c] = turned[:, r + oy, c + ox]
    x = moved
    for tag in ("brightness", "contrast", "saturation"):
        f = 0.8 + 0.4 * draw(tag)
        grey = 0.299 * x[0] + 0.587 * x[1] + 0.114 * x[2]
        x = np.clip(f * x + (1 - f) * {"brightness": 0.0, "contrast": grey.mean(), "saturation": grey}[tag], 0, 1)
    return (x - 0.5) / 0.5


@pytest.fixture(scope="module")
def uploads(spark, sf_mid):
    rows = spark.read.parquet(os.path.join(sf_mid, "images.parquet")).filter(
        "dataset = 'colour' and split = 'train' and channels = 3 and label is not null").collect()
    return {r["image_id"]: r for r in rows if len(r["pixels"]) == 3 * r["height"] * r["width"]}


def test_chain_equals_a_version_per_pixel(spark, sf_mid, uploads):
    got = imaging.augmented_epochs(spark, sf_mid, epochs=3).collect()
    assert len(got) == 3 * len(uploads) > 0 and {r["epoch"] for r in got} == {0, 1, 2}
    for r in got[::7]:
        image = uploads[r["image_id"]]
        want = one_image(image["pixels"], image["height"], image["width"], r["image_id"], r["epoch"])
        assert r["label"] == image["label"] and np.allclose(np.reshape(r["data"], (3, 32, 32)), want, atol=1e-12)


def test_batches_are_mixed_as_their_draws_say(spark, sf_mid, uploads):
    rows = imaging.mixed_training_batches(spark, sf_mid, epochs=6, batch_size=8).collect()
    batches = defaultdict(list)
    for r in rows:
        batches[r["epoch"], r["batch_id"]].append(r)
    assert len(rows) == 6 * len(uploads) and {r["mode"] for r in rows} == {"mixup", "cutmix", "none"}
    for (epoch, batch), members in batches.items():
        members.sort(key=lambda r: r["pos"])
        assert [r["pos"] for r in members] == list(range(len(members)))
        order = sorted(members, key=lambda r: (u_value("perm", epoch, batch, r["pos"]), r["pos"]))
        mix, share = u_value("mix", epoch, batch), u_value("lam", epoch, batch)
        half = math.floor(32 * math.sqrt(1 - share)) // 2
        cx, cy = (math.floor(32 * u_value(t, epoch, batch)) for t in ("cx", "cy"))
        x0, x1, y0, y1 = (min(32, max(0, v)) for v in (cx - half, cx + half, cy - half, cy + half))
        for r, other in zip(members, order):
            x, y = (one_image(i["pixels"], i["height"], i["width"], i["image_id"], epoch)
                    for i in (uploads[r["image_id"]], uploads[other["image_id"]]))
            if mix < 0.25:
                want, lam, mode = share * x + (1 - share) * y, share, "mixup"
            elif mix < 0.5:
                want, lam, mode = x.copy(), 1 - (x1 - x0) * (y1 - y0) / 1024, "cutmix"
                want[:, y0:y1, x0:x1] = y[:, y0:y1, x0:x1]
            else:
                want, lam, mode, other = x, 1.0, "none", None
            assert (r["mode"], r["partner_id"]) == (mode, other and other["image_id"]) and math.isclose(r["lam"], lam)
            assert r["y_b"] == uploads[other["image_id"] if other else r["image_id"]]["label"]
            assert np.allclose(np.reshape(r["data"], (3, 32, 32)), want, atol=1e-12)
