"""Image-column operators on channel-first ``data`` arrays.

Every transform is index arithmetic over the output positions, written with
Spark's ``transform`` and ``get``; random parameters are keyed draws of the
image id, so each image's augmentation is reproducible.  Shapes come from the
``channels``, ``height`` and ``width`` columns, so images of several sizes can
share a table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _zero() -> Column:
    return F.lit(0.0)


def let(value: Column, fn) -> Column:
    """``fn(v)`` with ``value`` evaluated once per row and bound to ``v``.

    The optimizer inlines a column that is referenced once into the expression
    that uses it, even inside a lambda, where it would then be re-evaluated for
    every element: chained array transforms would cost O(n^2) per image or
    worse.  Binding the value as the single element of an array evaluates it
    once, so every transform below stays linear in the pixels.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def let_many(values: list, fn) -> Column:
    """``fn(*vs)`` with each of ``values`` evaluated once per row (types kept).

    Per-image parameters such as keyed random draws are hashes; bound once they
    are not recomputed for every pixel.
    """
    packed = F.struct(*[v.alias(f"p{i}") for i, v in enumerate(values)])
    return let(packed, lambda s: fn(*[s.getField(f"p{i}") for i in range(len(values))]))


def _inside(y, x, h, w) -> Column:
    return (y >= 0) & (y < h) & (x >= 0) & (x < w)


def pixel(data: Column, c, y, x, h, w) -> Column:
    """Value at (c, y, x), 0 outside the image."""
    return F.when(_inside(y, x, h, w), F.get(data, c * h * w + y * w + x)).otherwise(_zero())


def over_output(c_n, h_out, w_out, fn) -> Column:
    """Array of ``fn(c, y, x)`` over a channel-first output of the given shape.

    Built as nested transforms over channels, rows and columns, so c, y and x
    are plain lambda variables rather than index arithmetic per element.
    """
    def channel(c):
        return F.transform(F.sequence(F.lit(0), h_out - 1),
                           lambda y: F.transform(F.sequence(F.lit(0), w_out - 1), lambda x: fn(c, y, x)))
    return F.flatten(F.flatten(F.transform(F.sequence(F.lit(0), c_n - 1), channel)))


def normalize(data: Column, mean: float = 0.5, std: float = 0.5) -> Column:
    return F.transform(data, lambda x: (x - F.lit(mean)) / F.lit(std))


def hflip(data: Column, w: Column) -> Column:
    """Mirror every row: (c, y, x) takes (c, y, W - 1 - x)."""
    return let(data, lambda d: F.transform(d, lambda v, i: F.get(d, i - (i % w) + (w - 1 - (i % w)))))


def pad_crop(data: Column, c_n, h, w, oy, ox, pad: int, out_h: int, out_w: int) -> Column:
    """Zero-pad by ``pad`` on each side and take the window at (oy, ox)."""
    def crop(d, oy_, ox_):
        return over_output(c_n, F.lit(out_h), F.lit(out_w),
                           lambda c, y, x: pixel(d, c, y + oy_ - pad, x + ox_ - pad, h, w))
    return let_many([data, oy, ox], crop)


def _axis(n_out, src_of, limit):
    """Per-output-index floor, next index (clamped to ``limit``) and fraction along one axis."""
    coords = F.transform(F.sequence(F.lit(0), n_out - 1), src_of)
    lo = F.transform(coords, lambda v: F.floor(v).cast("int"))
    return [lo, F.transform(lo, lambda v: F.least(v + 1, limit)), F.transform(coords, lambda v: v - F.floor(v))]


def _bilinear(data, c_n, h, w, out_h: int, out_w: int, sy_of, sx_of) -> Column:
    """Bilinear samples at source rows ``sy_of(y)`` and columns ``sx_of(x)``.

    The coordinates are separable, so their floors, neighbours and fractions
    are computed once per image and output row or column, not per pixel.
    """
    def sample(d, y0s, y1s, fys, x0s, x1s, fxs):
        def value(c, y, x):
            base = c * h * w
            y0, y1, fy = F.get(y0s, y), F.get(y1s, y), F.get(fys, y)
            x0, x1, fx = F.get(x0s, x), F.get(x1s, x), F.get(fxs, x)

            def p(yy, xx):
                return F.get(d, base + yy * w + xx)

            return ((F.lit(1.0) - fy) * ((F.lit(1.0) - fx) * p(y0, x0) + fx * p(y0, x1))
                    + fy * ((F.lit(1.0) - fx) * p(y1, x0) + fx * p(y1, x1)))
        return over_output(c_n, F.lit(out_h), F.lit(out_w), value)
    return let_many([data] + _axis(F.lit(out_h), sy_of, h - 1) + _axis(F.lit(out_w), sx_of, w - 1), sample)


def resize_bilinear(data: Column, c_n, h, w, out_h: int, out_w: int) -> Column:
    """Bilinear resampling with half-pixel centres, source coordinates clamped to the image."""
    def src(n_in, n_out):
        return lambda i: F.least(F.greatest((i + F.lit(0.5)) * n_in / F.lit(n_out) - F.lit(0.5), _zero()),
                                 (n_in - 1).cast("double"))
    return _bilinear(data, c_n, h, w, out_h, out_w, src(h, out_h), src(w, out_w))


def crop_resize_bilinear(data: Column, c_n, h, w, top, left, ch, cw, out_h: int, out_w: int) -> Column:
    """Bilinear resize of the box (top, left, ch, cw) to ``out_h`` x ``out_w``."""
    def box(start, n_in, n_out):
        return lambda i: start + F.least(F.greatest((i + F.lit(0.5)) * n_in / F.lit(n_out) - F.lit(0.5), _zero()),
                                         (n_in - 1).cast("double"))
    return let_many([top, left, ch, cw], lambda t, lft, chh, cww: _bilinear(
        data, c_n, h, w, out_h, out_w, box(t, chh, out_h), box(lft, cww, out_w)))


def pool2(data: Column, c_n, h, w, how: str) -> Column:
    """Non-overlapping 2x2 max or mean pooling; a trailing odd row or column is dropped."""
    ho, wo = F.floor(h / 2).cast("int"), F.floor(w / 2).cast("int")

    def value(d, c, y, x):
        base = c * h * w
        v = [F.get(d, base + (2 * y + dy) * w + 2 * x + dx) for dy in (0, 1) for dx in (0, 1)]
        return F.greatest(*v) if how == "max" else (v[0] + v[1] + v[2] + v[3]) / F.lit(4.0)
    return let(data, lambda d: over_output(c_n, ho, wo, lambda c, y, x: value(d, c, y, x)))


def convolve3x3(data: Column, h, w, weights: list[list[float]]) -> Column:
    """Same-size, zero-padded 3x3 cross-correlation of a one-channel image with a filter bank.

    ``weights[o]`` lists the 9 weights of filter o row by row; the output has one
    channel per filter.  The image is zero-padded once; each filter is then a
    sum of shifted gathers with its weights as literals (zero weights skipped).
    """
    wp = w + 2

    def bank(padded):
        def channel(f):
            def value(y, x):
                terms = [F.lit(float(f[a * 3 + b])) * F.get(padded, (y + a) * wp + x + b)
                         for a in range(3) for b in range(3) if f[a * 3 + b] != 0]
                out = _zero()
                for t in terms:
                    out = out + t
                return out
            return _grid(h, w, value)
        return F.concat(*[channel(f) for f in weights])
    return let(data, lambda d: let(_grid(h + 2, w + 2, lambda y, x: pixel(d, F.lit(0), y - 1, x - 1, h, w)), bank))


def pad_to(data: Column, c_n, h, w, hb, wb) -> Column:
    """Zero-pad at the right and bottom to hb x wb."""
    return let(data, lambda d: over_output(c_n, hb, wb, lambda c, y, x: pixel(d, c, y, x, h, w)))


def _grid(h, w, fn) -> Column:
    """Row-major array of ``fn(y, x)`` over an h x w grid."""
    return F.flatten(F.transform(F.sequence(F.lit(0), h - 1),
                                 lambda y: F.transform(F.sequence(F.lit(0), w - 1), lambda x: fn(y, x))))


def rotate_nearest(data: Column, c_n, h, w, degrees: Column) -> Column:
    """Rotate about the centre by ``degrees``, nearest source pixel, zero fill.

    The source position of every output pixel is computed once per image (not
    per channel) as a flat index, -1 where it falls outside; the channels are
    then plain gathers.
    """
    a = degrees * F.lit(math.pi / 180.0)
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0

    def rotated(d, cos_a, sin_a):
        sxs = _grid(h, w, lambda y, x: F.floor(cos_a * (x - cx) + sin_a * (y - cy) + cx + 0.5).cast("int"))
        sys_ = _grid(h, w, lambda y, x: F.floor(-sin_a * (x - cx) + cos_a * (y - cy) + cy + 0.5).cast("int"))
        src = F.zip_with(sys_, sxs, lambda sy, sx: F.when(_inside(sy, sx, h, w), sy * w + sx).otherwise(F.lit(-1)))
        return let(src, lambda si: F.flatten(F.transform(
            F.sequence(F.lit(0), c_n - 1),
            lambda c: F.transform(si, lambda k: F.when(k >= 0, F.get(d, c * h * w + k)).otherwise(_zero())))))
    return let_many([data, F.cos(a), F.sin(a)], rotated)


def blend(a: Column, b: Column, lam: Column) -> Column:
    """lam * a + (1 - lam) * b element-wise."""
    return let(lam, lambda m: F.zip_with(a, b, lambda x, y: m * x + (F.lit(1.0) - m) * y))


def paste_box(own: Column, other: Column, w, x0, x1, y0, y1, hw) -> Column:
    """Take ``other``'s pixels inside the half-open box, ``own`` elsewhere."""
    def pasted(o, x0_, x1_, y0_, y1_):
        def pick(v, i):
            r = i % hw
            y, x = F.floor(r / w), r % w
            inside = (x >= x0_) & (x < x1_) & (y >= y0_) & (y < y1_)
            return F.when(inside, F.get(o, i)).otherwise(v)
        return F.transform(own, pick)
    return let_many([other, x0, x1, y0, y1], pasted)


def clamp01(data: Column) -> Column:
    return F.transform(data, lambda x: F.least(F.lit(1.0), F.greatest(_zero(), x)))


def _grey(d: Column, hw) -> Column:
    return F.transform(F.sequence(F.lit(0), hw - 1), lambda p: F.lit(0.299) * F.get(d, p)
                       + F.lit(0.587) * F.get(d, p + hw) + F.lit(0.114) * F.get(d, p + 2 * hw))


def color_jitter(df: DataFrame, data: str, hw: Column, brightness: Column, contrast: Column,
                 saturation: Column) -> DataFrame:
    """Brightness, contrast and saturation blends on RGB images, clamped after each.

    Brightness blends with black, contrast with the image's mean grey level and
    saturation with each pixel's grey level (0.299 R + 0.587 G + 0.114 B).
    Every intermediate array and the mean are bound with ``let``, so each is
    computed once per image.
    """
    def jitter(img, br, con, sat):
        def saturate(c):
            return let(_grey(c, hw), lambda g: clamp01(F.transform(
                c, lambda x, i: sat * x + (F.lit(1.0) - sat) * F.get(g, i % hw))))

        def contrasted(b):
            mean_grey = F.aggregate(_grey(b, hw), _zero(), lambda acc, v: acc + v) / hw
            return let(mean_grey, lambda m: let(clamp01(F.transform(
                b, lambda x: con * x + (F.lit(1.0) - con) * m)), saturate))

        return let(clamp01(F.transform(img, lambda x: x * br)), contrasted)
    return df.withColumn(data, let_many([F.col(data), brightness, contrast, saturation], jitter))
