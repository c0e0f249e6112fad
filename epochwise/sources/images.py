"""Uploaded image rows: validation and decoding to channel-first values in [0, 1]."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Decoded values that one Arrow batch holds at most, unless a single image has more.
MOST_VALUES = 1 << 20


def _decode(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Interleaved uint8 bytes (offset (y*W + x)*C + c) to channel-first values / 255.

    Decoded values take eight times the bytes, so they leave in batches of bounded size.
    """
    def batch(images: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0, *map(len, images)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(images) / 255.0)

    for columns in batches:
        images, values = [], 0
        for pixels, *shape in zip(*columns):
            height, width, channels = (int(n.as_py()) for n in shape)
            image = np.frombuffer(pixels.as_buffer(), np.uint8).reshape(height, width, channels).transpose(2, 0, 1).ravel()
            if images and values + len(image) > MOST_VALUES:
                yield batch(images)
                images, values = [], 0
            images.append(image)
            values += len(image)
        if images:
            yield batch(images)


def decode_pixels(pixels, height, width, channels):
    """Arrow-batched decoding of the pixel bytes (see ``_decode``)."""
    return F.arrow_udf(_decode, "array<double>")(pixels, height, width, channels)


def validate_images(raw: DataFrame) -> DataFrame:
    """Add ``reason``: 'truncated' for a wrong byte count, 'no_label', or NULL when usable."""
    n = F.col("height") * F.col("width") * F.col("channels")
    return raw.withColumn("reason", F.when(F.length("pixels") != n, F.lit("truncated"))
                          .when(F.col("label").isNull(), F.lit("no_label")))


def decode_images(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded usable images, quarantined rows with their reason)."""
    v = validate_images(raw)
    good = v.filter(F.col("reason").isNull())
    decoded = good.select("image_id", "dataset", "split", "stage", "label", "channels", "height", "width",
                          decode_pixels("pixels", "height", "width", "channels").alias("data"))
    return decoded, v.filter(F.col("reason").isNotNull()).drop("pixels")
