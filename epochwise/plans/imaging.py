"""Image jobs: ingest, sampling and batching of image tables, and augmentation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epochwise.functions.keyed import exact_rank, u, u_value, with_quantile_bucket
from epochwise.functions.sqltext import duck_u
from epochwise.operators import augment
from epochwise.operators import images as im
from epochwise.operators.sampling import (assign_batches as batch_rows, class_quotas, in_batch_partner,
                                          random_split, shuffle_positions, stratified_pick)
from epochwise.plans._io import write_parquet
from epochwise.plans.preparation import _stratified_sql
from epochwise.sources.images import decode_images, validate_images
from epochwise.sources.tables import read_table


def decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable images decoded to channel-first values in [0, 1]."""
    return decode_images(read_table(spark, base_dir, "images"))[0]


def image_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate uploads and decode their bytes; bad rows go to a quarantine table."""
    good, bad = decode_images(read_table(spark, base_dir, "images"))
    write_parquet(good, out_dir, "images_decoded", ["dataset", "split"])
    write_parquet(bad, out_dir, "images_quarantine")
    return good


def shuffle_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible permutation position for every image."""
    d = read_table(spark, base_dir, "images").select("image_id")
    return shuffle_positions(d, "image_id")


def split_random(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact-size random train/test parts per dataset."""
    d = read_table(spark, base_dir, "images").select("image_id", "dataset")
    return random_split(d, "image_id", 0.2, ["dataset"]).select("image_id", "dataset", "split")


def sample_stratified(spark: SparkSession, base_dir: str) -> DataFrame:
    """An exact, class-proportional tenth of the labelled colour training images."""
    d = (read_table(spark, base_dir, "images").select("image_id", "dataset", "split", "label")
         .filter((F.col("dataset") == "colour") & (F.col("split") == "train") & F.col("label").isNotNull())
         .select("image_id", "label"))
    q = class_quotas(d, "label", "floor", 0.1)
    return stratified_pick(d, "image_id", "label", q, "sample").filter("picked").select("image_id", "label")


def concat_offset_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digits and fashion images in one set, fashion labels shifted by 10."""
    d = read_table(spark, base_dir, "images").select("image_id", "dataset", "label")
    a = d.filter(F.col("dataset") == "digits").select(F.lit(0).alias("source"), "image_id", "label")
    b = d.filter(F.col("dataset") == "fashion").select(F.lit(1).alias("source"), "image_id",
                                                       (F.col("label") + 10).alias("label"))
    return a.unionByName(b)


def assign_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training images in batches of 64 for epochs 0-2, reshuffled per epoch."""
    d = read_table(spark, base_dir, "images").filter(F.col("split") == "train").select("image_id")
    return batch_rows(d, "image_id", 64, [0, 1, 2]).select("epoch", "image_id", "batch_id", "pos")


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images per class, dataset and split with the largest-to-smallest class ratio."""
    d = read_table(spark, base_dir, "images").select("dataset", "split", "label")
    g = d.groupBy("dataset", "split", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("dataset", "split")
    lab = F.col("label").isNotNull()
    hi = F.max(F.when(lab, F.col("n_rows"))).over(w)
    lo = F.min(F.when(lab, F.col("n_rows"))).over(w)
    return g.select("dataset", "split", "label", "n_rows",
                    (F.col("n_rows") / F.sum("n_rows").over(w)).alias("share"),
                    F.coalesce(hi / lo, F.lit(0.0)).alias("imbalance"))


def image_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded values mapped from [0, 1] to [-1, 1] per channel."""
    return decoded(spark, base_dir).select("image_id", im.normalize(F.col("data")).alias("data"))


def image_resize(spark: SparkSession, base_dir: str, size: int = 32) -> DataFrame:
    """Greyscale images enlarged to size x size by bilinear interpolation."""
    d = decoded(spark, base_dir).filter(F.col("dataset").isin("digits", "fashion"))
    d = d.withColumn("_out", im.resize_bilinear(F.col("data"), F.col("channels"), F.col("height"),
                                                F.col("width"), size, size))
    return d.select("image_id", F.lit(size).alias("height"), F.lit(size).alias("width"), F.col("_out").alias("data"))


def image_flip(spark: SparkSession, base_dir: str, p: float = 0.5) -> DataFrame:
    """Horizontal mirror with probability p, keyed by image."""
    d = decoded(spark, base_dir).withColumn("flipped", u("flip", "image_id", 0) < p)
    return d.select("image_id", "flipped", F.when(F.col("flipped"), im.hflip(F.col("data"), F.col("width")))
                    .otherwise(F.col("data")).alias("data"))


def image_rotate(spark: SparkSession, base_dir: str, degrees: float = 10.0) -> DataFrame:
    """Rotation by a keyed angle in [-degrees, degrees] about the centre, nearest pixel, zero fill."""
    d = decoded(spark, base_dir).withColumn("angle", (F.lit(2.0) * u("rotate", "image_id", 0) - 1) * degrees)
    return d.select("image_id", "angle", im.rotate_nearest(F.col("data"), F.col("channels"), F.col("height"),
                                                           F.col("width"), F.col("angle")).alias("data"))


def image_pad_crop(spark: SparkSession, base_dir: str, pad: int = 4, size: int = 32) -> DataFrame:
    """Colour images zero-padded by 4 and cropped back to 32 x 32 at a keyed offset."""
    d = decoded(spark, base_dir).filter((F.col("dataset") == "colour") & (F.col("height") == size)
                                        & (F.col("width") == size))
    span = 2 * pad + 1
    d = (d.withColumn("oy", F.floor(u("crop_y", "image_id", 0) * span).cast("int"))
         .withColumn("ox", F.floor(u("crop_x", "image_id", 0) * span).cast("int")))
    return d.select("image_id", "oy", "ox", im.pad_crop(F.col("data"), F.col("channels"), F.col("height"),
                                                        F.col("width"), F.col("oy"), F.col("ox"), pad, size,
                                                        size).alias("data"))


def image_resized_crop(spark: SparkSession, base_dir: str, size: int = 32, tries: int = 10) -> DataFrame:
    """A keyed random box of 50-100% of the area, aspect log-uniform in [3/4, 4/3], resized to 32 x 32.

    Up to ``tries`` boxes are drawn; the first that fits is used, else the whole image.
    """
    import math
    d = decoded(spark, base_dir)
    area = (F.col("height") * F.col("width")).cast("double")
    lo, hi = math.log(3 / 4), math.log(4 / 3)
    cands = F.transform(F.sequence(F.lit(0), F.lit(tries - 1)), lambda k: F.struct(
        F.round(F.sqrt(area * (F.lit(0.5) + F.lit(0.5) * u("rrc_area", "image_id", k))
                       * F.exp(F.lit(lo) + F.lit(hi - lo) * u("rrc_ratio", "image_id", k)))).cast("int").alias("cw"),
        F.round(F.sqrt(area * (F.lit(0.5) + F.lit(0.5) * u("rrc_area", "image_id", k))
                       / F.exp(F.lit(lo) + F.lit(hi - lo) * u("rrc_ratio", "image_id", k)))).cast("int").alias("ch"),
        k.alias("k")))
    d = d.withColumn("_box", F.get(F.filter(cands, lambda b: (b["cw"] > 0) & (b["ch"] > 0) & (b["cw"] <= F.col("width"))
                                            & (b["ch"] <= F.col("height"))), 0))
    d = (d.withColumn("crop_h", F.coalesce(F.col("_box.ch"), F.col("height")))
         .withColumn("crop_w", F.coalesce(F.col("_box.cw"), F.col("width")))
         .withColumn("top", F.floor(u("rrc_top", "image_id", 0) * (F.col("height") - F.col("crop_h") + 1)).cast("int"))
         .withColumn("left", F.floor(u("rrc_left", "image_id", 0) * (F.col("width") - F.col("crop_w") + 1)).cast("int")))
    return d.select("image_id", "top", "left", "crop_h", "crop_w",
                    im.crop_resize_bilinear(F.col("data"), F.col("channels"), F.col("height"), F.col("width"),
                                            F.col("top"), F.col("left"), F.col("crop_h"), F.col("crop_w"),
                                            size, size).alias("data"))


def image_color_jitter(spark: SparkSession, base_dir: str, strength: float = 0.2) -> DataFrame:
    """Keyed brightness, contrast and saturation factors in [0.8, 1.2] on colour images."""
    d = decoded(spark, base_dir).filter((F.col("dataset") == "colour") & (F.col("channels") == 3))
    for name in ("brightness", "contrast", "saturation"):
        d = d.withColumn(name, F.lit(1.0 - strength) + F.lit(2 * strength) * u(f"jitter_{name}", "image_id", 0))
    d = im.color_jitter(d, "data", F.col("height") * F.col("width"), F.col("brightness"),
                        F.col("contrast"), F.col("saturation"))
    return d.select("image_id", "brightness", "contrast", "saturation", "data")


def _id_ordered_batches(d: DataFrame, size: int) -> DataFrame:
    d = with_quantile_bucket(d, "image_id", "_qb")
    r = exact_rank(d, ["image_id"], F.col("_qb"), out="_r").drop("_qb")
    return (r.withColumn("batch_id", F.expr(f"_r div {size}").cast("bigint"))
            .withColumn("pos", F.expr(f"_r % {size}").cast("int")).drop("_r"))


def pad_images(spark: SparkSession, base_dir: str, batch: int = 8) -> DataFrame:
    """Colour images in id-ordered batches of 8, zero-padded to the batch's largest size."""
    d = decoded(spark, base_dir).filter(F.col("dataset") == "colour")
    b = _id_ordered_batches(d, batch)
    w = Window.partitionBy("batch_id")
    b = b.withColumn("hb", F.max("height").over(w)).withColumn("wb", F.max("width").over(w))
    b = b.withColumn("_out", im.pad_to(F.col("data"), F.col("channels"), F.col("height"), F.col("width"),
                                       F.col("hb"), F.col("wb")))
    return b.select("image_id", "batch_id", F.col("hb").alias("height"), F.col("wb").alias("width"),
                    F.col("_out").alias("data"))


def _mix_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded 28x28 digit training images with epoch-0 batches of 64 and in-batch partners."""
    d = decoded(spark, base_dir).filter((F.col("dataset") == "digits") & (F.col("split") == "train")
                                        & (F.col("height") == 28) & (F.col("width") == 28))
    b = batch_rows(d.select("image_id", "label", "data"), "image_id", 64, [0])
    pairs = in_batch_partner(b, ["batch_id"])
    partner = b.select("batch_id", F.col("pos").alias("partner_pos"), F.col("image_id").alias("partner_id"),
                       F.col("label").alias("y_b"), F.col("data").alias("data_b"))
    return b.join(pairs, ["batch_id", "pos"]).join(partner, ["batch_id", "partner_pos"])


def mixup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each image blended with an in-batch partner by one keyed weight per batch."""
    m = _mix_base(spark, base_dir).withColumn("lam", u("mixup", "batch_id"))
    return m.select("image_id", "batch_id", "partner_id", "lam", F.col("label").alias("y_a"), "y_b",
                    im.blend(F.col("data"), F.col("data_b"), F.col("lam")).alias("data"))


def cutmix(spark: SparkSession, base_dir: str, side: int = 28) -> DataFrame:
    """A keyed box per batch pasted from the partner; lam becomes the kept area share."""
    m = _mix_base(spark, base_dir)
    cut = F.floor(F.lit(side) * F.sqrt(F.lit(1.0) - u("cutmix", "batch_id"))).cast("int")
    cx = F.floor(u("cx", "batch_id") * side).cast("int")
    cy = F.floor(u("cy", "batch_id") * side).cast("int")

    def clip(v):
        return F.least(F.lit(side), F.greatest(F.lit(0), v))

    half = F.floor(cut / 2).cast("int")
    m = (m.withColumn("x0", clip(cx - half)).withColumn("x1", clip(cx + half))
         .withColumn("y0", clip(cy - half)).withColumn("y1", clip(cy + half)))
    m = m.withColumn("lam", F.lit(1.0) - ((F.col("x1") - F.col("x0")) * (F.col("y1") - F.col("y0"))) / F.lit(side * side * 1.0))
    return m.select("image_id", "batch_id", "partner_id", "lam", F.col("label").alias("y_a"), "y_b",
                    "x0", "x1", "y0", "y1",
                    im.paste_box(F.col("data"), F.col("data_b"), F.lit(side), F.col("x0"), F.col("x1"),
                                 F.col("y0"), F.col("y1"), F.lit(side * side)).alias("data"))


def _colour_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable colour training images, still as uploaded bytes."""
    usable = validate_images(read_table(spark, base_dir, "images")).filter("reason IS NULL")
    return (usable.filter("dataset = 'colour' AND split = 'train' AND channels = 3")
            .select("image_id", "label", "pixels", "height", "width"))


def augmented_epochs(spark: SparkSession, base_dir: str, epochs: int = 10) -> DataFrame:
    """Every colour training image after the whole augmentation chain, with fresh draws in each epoch."""
    rows = (_colour_uploads(spark, base_dir).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
            .withColumn("draws", augment.draws("image_id")))
    return rows.mapInArrow(augment.augmenter(["epoch", "image_id", "label"]),
                           "epoch int, image_id long, label int, data array<double>")


def mixed_training_batches(spark: SparkSession, base_dir: str, epochs: int = 10, batch_size: int = 128,
                           mix_share: float = 0.5) -> DataFrame:
    """Shuffled batches of augmented images, each batch mixed by MixUp, by CutMix or left as it is.

    Ranking and pairing move ids alone.  Uploaded bytes join the finished plan, and both
    images of a pair are augmented and mixed in one step.
    """
    images = _colour_uploads(spark, base_dir)
    batches = batch_rows(images.select("image_id", "label"), "image_id", batch_size, list(range(epochs)))
    batch = ["epoch", "batch_id"]
    order = Window.partitionBy(*batch).orderBy("draw", "pos")
    partners = (batches.select(*batch, F.col("image_id").alias("partner_id"), F.col("label").alias("partner_label"),
                               "pos", u("perm", "epoch", "batch_id", "pos").alias("draw"))
                .withColumn("pos", (F.row_number().over(order) - 1).cast("int")).drop("draw"))
    mix, share = u("mix", *batch), u("lam", *batch)
    half = F.floor(F.floor(augment.SIDE * F.sqrt(1 - share)) / 2).cast("int")

    def edge(tag: str, move: Column) -> Column:
        at = F.floor(u(tag, *batch) * augment.SIDE).cast("int") + move
        return F.greatest(F.lit(0), F.least(F.lit(augment.SIDE), at))
    area = (F.col("x1") - F.col("x0")) * (F.col("y1") - F.col("y0"))
    mixed = F.col("mode") != "none"
    plan = (batches.join(partners, [*batch, "pos"])
            .withColumn("mode", F.when(mix < mix_share / 2, "mixup").when(mix < mix_share, "cutmix").otherwise("none"))
            .withColumns({"x0": edge("cx", -half), "x1": edge("cx", half), "y0": edge("cy", -half), "y1": edge("cy", half)})
            .withColumn("lam", F.when(F.col("mode") == "mixup", share)
                        .when(F.col("mode") == "cutmix", 1 - area / augment.SIDE**2).otherwise(1.0))
            .withColumn("partner_id", F.when(mixed, F.col("partner_id")))
            .withColumn("y_b", F.when(mixed, F.col("partner_label")).otherwise(F.col("label"))))
    own = images.select("image_id", "pixels", "height", "width")
    other = own.toDF("partner_id", "partner_pixels", "partner_height", "partner_width")
    kept = ["epoch", "image_id", "batch_id", "pos", "mode", "partner_id", "lam", "y_a", "y_b"]
    return (plan.withColumnRenamed("label", "y_a").join(own, "image_id").join(other, "partner_id", "left")
            .withColumns({"draws": augment.draws("image_id"), "partner_draws": augment.draws("partner_id")})
            .select(*kept, "x0", "x1", "y0", "y1", *(f"{side}{c}" for side in ("", "partner_")
                                                     for c in ("pixels", "height", "width", "draws")))
            .mapInArrow(augment.mixer(kept), "epoch int, image_id long, batch_id long, pos int, mode string, "
                                             "partner_id long, lam double, y_a int, y_b int, data array<double>"))


def filter_bank(n: int = 4) -> list[list[float]]:
    """Four fixed 3x3 filters with keyed weights in [-0.1, 0.1]."""
    return [[0.1 * (2 * u_value("filter", o, a, b) - 1) for a in range(3) for b in range(3)] for o in range(n)]


def image_convolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greyscale digits through a fixed bank of four 3x3 filters, same size, zero padding."""
    d = decoded(spark, base_dir).filter((F.col("dataset") == "digits") & (F.col("channels") == 1))
    bank = filter_bank()
    d = d.withColumn("_out", im.convolve3x3(F.col("data"), F.col("height"), F.col("width"), bank))
    return d.select("image_id", F.lit(len(bank)).alias("channels"), "height", "width", F.col("_out").alias("data"))


def image_pool(spark: SparkSession, base_dir: str) -> DataFrame:
    """2x2 max and mean pooling of greyscale images."""
    d = decoded(spark, base_dir).filter(F.col("dataset").isin("digits", "fashion"))
    args = (F.col("data"), F.col("channels"), F.col("height"), F.col("width"))
    d = d.withColumn("max_data", im.pool2(*args, "max")).withColumn("avg_data", im.pool2(*args, "avg"))
    return d.select("image_id", F.floor(F.col("height") / 2).cast("int").alias("height"),
                    F.floor(F.col("width") / 2).cast("int").alias("width"), "max_data", "avg_data")


def image_batch_norm(spark: SparkSession, base_dir: str, eps: float = 1e-5) -> DataFrame:
    """Training-mode batch normalisation per (batch, channel) of 3x32x32 colour training images."""
    d = decoded(spark, base_dir).filter((F.col("dataset") == "colour") & (F.col("split") == "train")
                                        & (F.col("channels") == 3) & (F.col("height") == 32)
                                        & (F.col("width") == 32))
    b = batch_rows(d.select("image_id", "data"), "image_id", 64, [0])
    hw = 32 * 32
    per_img = b.select("batch_id", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(2)), lambda c: F.struct(
        F.aggregate(F.slice("data", c * hw + 1, hw), F.lit(0.0), lambda a, x: a + x).alias("s"),
        F.aggregate(F.slice("data", c * hw + 1, hw), F.lit(0.0), lambda a, x: a + x * x).alias("ss")))).alias("c", "m"))
    stats = per_img.groupBy("batch_id", "c").agg(F.sum("m.s").alias("s"), F.sum("m.ss").alias("ss"),
                                                 (F.count(F.lit(1)) * hw).alias("n"))
    stats = stats.select("batch_id", "c", (F.col("s") / F.col("n")).alias("mean"),
                         (F.col("ss") / F.col("n") - (F.col("s") / F.col("n")) ** 2).alias("var"))
    per_batch = stats.groupBy("batch_id").agg(F.array_sort(F.collect_list(F.struct("c", "mean", "var"))).alias("st"))
    j = b.join(per_batch, "batch_id")
    out = F.transform("data", lambda x, i: (x - F.get(F.col("st"), F.floor(i / hw).cast("int"))["mean"])
                      / F.sqrt(F.get(F.col("st"), F.floor(i / hw).cast("int"))["var"] + F.lit(eps)))
    return j.select("image_id", "batch_id", out.alias("data"))


# ---------------------------------------------------------------- reference SQL

DECODED_SQL = """
SELECT image_id, dataset, split, stage, label, channels, height, width,
       list_transform(range(channels * height * width), lambda i:
         CAST(('0x' || substr(hex(pixels),
               2 * (((i % (height * width)) // width * width + i % width) * channels + i // (height * width)) + 1,
               2))::INTEGER AS DOUBLE) / 255.0) AS data
FROM images WHERE octet_length(pixels) = height * width * channels AND label IS NOT NULL
"""

IMAGE_INGEST_SQL = DECODED_SQL

SHUFFLE_ROWS_SQL = f"""
SELECT image_id, row_number() OVER (ORDER BY {duck_u('shuffle', 'image_id')}, image_id) - 1 AS pos FROM images
"""

SPLIT_RANDOM_SQL = f"""
SELECT image_id, dataset,
       CASE WHEN row_number() OVER (PARTITION BY dataset ORDER BY {duck_u('split', 'image_id')}, image_id) - 1
                 < (count(*) OVER (PARTITION BY dataset) * 2) // 10 THEN 'test' ELSE 'train' END AS split
FROM images
"""

CONCAT_OFFSET_LABELS_SQL = """
SELECT 0 AS source, image_id, label FROM images WHERE dataset = 'digits'
UNION ALL SELECT 1, image_id, label + 10 FROM images WHERE dataset = 'fashion'
"""

ASSIGN_BATCHES_SQL = f"""
WITH e AS (SELECT CAST(range AS INTEGER) AS epoch FROM range(3)),
r AS (SELECT epoch, image_id, row_number() OVER (PARTITION BY epoch ORDER BY {duck_u('batch', 'epoch', 'image_id')},
                                                  image_id) - 1 AS rk
      FROM images, e WHERE split = 'train')
SELECT epoch, image_id, rk // 64 AS batch_id, CAST(rk % 64 AS INTEGER) AS pos FROM r
"""

CLASS_DISTRIBUTION_SQL = """
WITH g AS (SELECT dataset, split, label, count(*) AS n_rows FROM images GROUP BY ALL)
SELECT dataset, split, label, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY dataset, split) AS share,
       coalesce(max(n_rows) FILTER (WHERE label IS NOT NULL) OVER (PARTITION BY dataset, split)
                / min(n_rows) FILTER (WHERE label IS NOT NULL) OVER (PARTITION BY dataset, split), 0.0) AS imbalance
FROM g
"""

IMAGE_NORMALIZE_SQL = f"""
SELECT image_id, list_transform(data, lambda x: (x - 0.5) / 0.5) AS data FROM ({DECODED_SQL})
"""

IMAGE_FLIP_SQL = f"""
SELECT image_id, f AS flipped,
       CASE WHEN f THEN list_transform(range(len(data)), lambda i: data[i - i % width + (width - 1 - i % width) + 1])
            ELSE data END AS data
FROM (SELECT *, {duck_u('flip', 'image_id', '0')} < 0.5 AS f FROM ({DECODED_SQL}))
"""

IMAGE_PAD_CROP_SQL = f"""
WITH d AS (SELECT *, CAST(floor({duck_u('crop_y', 'image_id', '0')} * 9) AS INTEGER) AS oy,
                  CAST(floor({duck_u('crop_x', 'image_id', '0')} * 9) AS INTEGER) AS ox
           FROM ({DECODED_SQL}) WHERE dataset = 'colour' AND height = 32 AND width = 32)
SELECT image_id, oy, ox, list_transform(range(channels * 1024), lambda i:
         CASE WHEN (i % 1024) // 32 + oy - 4 BETWEEN 0 AND 31 AND i % 32 + ox - 4 BETWEEN 0 AND 31
              THEN data[(i // 1024) * 1024 + ((i % 1024) // 32 + oy - 4) * 32 + (i % 32 + ox - 4) + 1]
              ELSE 0.0 END) AS data
FROM d
"""

SAMPLE_STRATIFIED_SQL = f"""
SELECT id AS image_id, CAST(label AS INTEGER) AS label
FROM ({_stratified_sql("SELECT * FROM images WHERE dataset = 'colour' AND split = 'train' AND label IS NOT NULL",
                       "image_id", "label", "sample", "sum(n_c) // 10")})
WHERE picked
"""
