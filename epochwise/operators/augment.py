"""Whole augmentation chains on Arrow batches of images.

Random draws are columns, keyed by image and epoch, so each epoch sees fresh ones and a
retried task repeats them.  Pixels travel as the bytes they were uploaded as and become
numbers only here, many images at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from epochwise.functions.keyed import u

SIDE, PAD, MOST_DEGREES = 32, 4, 15
GREY = np.array([0.299, 0.587, 0.114])
DRAWS = ["flip", "rotate", "crop_y", "crop_x", "brightness", "contrast", "saturation"]
IMAGES_AT_ONCE = 256


def draws(id_col: str, epoch_col: str = "epoch") -> Column:
    """The chain's uniform draws for an image in an epoch, in the order of ``DRAWS``."""
    return F.array(*(u(tag, id_col, epoch_col) for tag in DRAWS))


def fit_side(pixels: bytes, height: int, width: int, side: int = SIDE) -> np.ndarray:
    """Decoded (3, side, side) image, cut or zero-padded at the right and bottom."""
    image = np.frombuffer(pixels, np.uint8).reshape(height, width, 3)[:side, :side]
    return np.pad(image, ((0, side - image.shape[0]), (0, side - image.shape[1]), (0, 0))).transpose(2, 0, 1) / 255.0


def _take(images: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Each image's pixels from the given places, 0 where they lie outside."""
    side = images.shape[-1]
    inside = (rows >= 0) & (rows < side) & (columns >= 0) & (columns < side)
    at = np.where(inside, rows * side + columns, 0).reshape(len(images), 1, -1)
    taken = np.take_along_axis(images.reshape(len(images), 3, -1), at, axis=2)
    return taken.reshape(images.shape) * inside[:, None]


def _blend_with(images: np.ndarray, factors: np.ndarray, other) -> np.ndarray:
    return np.clip(factors * images + (1 - factors) * other, 0.0, 1.0)


def augment(images: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """Mirror, rotate, shift, jitter colours and normalise a stack of (3, side, side) images."""
    side = images.shape[-1]
    draw = dict(zip(DRAWS, drawn.T[:, :, None, None]))
    images = np.where(draw["flip"][:, None] < 0.5, images[..., ::-1], images)
    angle = np.radians(2 * MOST_DEGREES * draw["rotate"] - MOST_DEGREES)
    y, x = np.mgrid[:side, :side]
    y, x, middle = y - (side - 1) / 2, x - (side - 1) / 2, side / 2
    images = _take(images, np.floor(middle + x * np.sin(angle) + y * np.cos(angle)).astype(int),
                   np.floor(middle + x * np.cos(angle) - y * np.sin(angle)).astype(int))
    shifts = [np.floor(draw[tag] * (2 * PAD + 1)).astype(int) - PAD for tag in ("crop_y", "crop_x")]
    y, x = np.mgrid[:side, :side]
    images = _take(images, y + shifts[0], x + shifts[1])
    factor = {tag: 0.8 + 0.4 * draw[tag][:, None] for tag in ("brightness", "contrast", "saturation")}

    def grey(of: np.ndarray) -> np.ndarray:
        return (of * GREY[:, None, None]).sum(axis=1, keepdims=True)
    images = _blend_with(images, factor["brightness"], 0.0)
    images = _blend_with(images, factor["contrast"], grey(images).mean(axis=(2, 3), keepdims=True))
    images = _blend_with(images, factor["saturation"], grey(images))
    return (images - 0.5) / 0.5


def _augmented(batch, prefix: str = "") -> np.ndarray:
    """The augmented images of a batch, from columns pixels, height, width and draws."""
    columns = (batch[prefix + c].to_pylist() for c in ("pixels", "height", "width"))
    images = np.stack([fit_side(*row) for row in zip(*columns)])
    return augment(images, np.array(batch[prefix + "draws"].to_pylist()))


def _with_data(batch, kept: list[str], data: np.ndarray):
    import pyarrow as pa
    values = pa.array(data.reshape(-1))
    offsets = pa.array(np.arange(len(data) + 1, dtype=np.int32) * data[0].size)
    return pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.ListArray.from_arrays(offsets, values)],
                                      names=[*kept, "data"])


def _pieces(batches) -> Iterator:
    for batch in batches:
        for first in range(0, batch.num_rows, IMAGES_AT_ONCE):
            yield batch.slice(first, IMAGES_AT_ONCE)


def augmenter(kept: list[str]) -> Callable:
    """For mapInArrow: the kept columns and the augmented image as ``data``."""
    def run(batches):
        for batch in _pieces(batches):
            yield _with_data(batch, kept, _augmented(batch))
    return run


def mixer(kept: list[str]) -> Callable:
    """For mapInArrow: augment each image and its partner, then mix them by ``mode``.

    'mixup' blends them by ``lam``; 'cutmix' takes the box [y0, y1) x [x0, x1) from the
    partner; rows with another mode keep their own image, and need no partner.
    """
    def run(batches):
        for batch in _pieces(batches):
            data, mode = _augmented(batch), np.array(batch["mode"].to_pylist())
            mixed = np.flatnonzero(mode != "none")
            if len(mixed):
                some = batch.take(mixed)
                own, partner = data[mixed], _augmented(some, "partner_")
                lam = some["lam"].to_numpy()[:, None, None, None]
                y, x = np.mgrid[:data.shape[-1], :data.shape[-1]]
                y0, y1, x0, x1 = (some[c].to_numpy()[:, None, None] for c in ("y0", "y1", "x0", "x1"))
                box = ((y >= y0) & (y < y1) & (x >= x0) & (x < x1))[:, None]
                data[mixed] = np.where((mode[mixed] == "mixup")[:, None, None, None], lam * own + (1 - lam) * partner,
                                       np.where(box, partner, own))
            yield _with_data(batch, kept, data)
    return run
