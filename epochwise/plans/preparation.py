"""Preparation jobs: clean contacts, housing and specimen tables, encode, scale,
split and impute, and the leak-free training table built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epochwise.functions.keyed import u
from epochwise.functions.sqltext import duck_u
from epochwise.functions.text import strip_ws
from epochwise.operators import features as fx
from epochwise.operators.joins import join_small
from epochwise.operators.sampling import stratified_split
from epochwise.plans._io import write_parquet
from epochwise.sources.contacts import (NUMERIC_COLUMNS, TEXT_COLUMNS, distinct_contacts,
                                        exact_yes_label, ingest_contacts)
from epochwise.session import work_path
from epochwise.sources.delimited import read_delimited, write_delimited
from epochwise.sources.tables import read_table

HOUSING_FEATURES = ["med_inc", "house_age", "ave_rooms", "ave_bedrms", "population",
                    "ave_occup", "latitude", "longitude"]
SPECIMEN_FEATURES = ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]


# ---------------------------------------------------------------- contacts

def bank_contacts_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse re-exported contacts and keep those with a yes/no target."""
    clean, bad = ingest_contacts(read_table(spark, base_dir, "bank_contacts"))
    write_parquet(clean, out_dir, "contacts")
    write_parquet(bad, out_dir, "contacts_quarantine")
    return clean.select("contact_id", "target", "copies")


BANK_CONTACTS_INGEST_SQL = """
SELECT contact_id,
       CASE lower(trim(any_value(y))) WHEN 'yes' THEN 1 ELSE 0 END AS target,
       count(*) AS copies
FROM bank_contacts GROUP BY contact_id
HAVING lower(trim(any_value(y))) IN ('yes', 'no')
"""


def delimited_contacts_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exchange contacts as semicolon-delimited text: write every row, then return what the files hold."""
    contacts = read_table(spark, base_dir, "bank_contacts")
    folder = work_path(spark, "contacts-text")
    write_delimited(contacts, folder)
    return read_delimited(spark, folder, contacts.schema)


DELIMITED_CONTACTS_ROUNDTRIP_SQL = "SELECT * FROM bank_contacts"


def binarize_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 when y is exactly 'yes', else 0; case and spaces matter."""
    raw = read_table(spark, base_dir, "bank_contacts").select("contact_id", "y")
    return (distinct_contacts(raw, ["y"])
            .select("contact_id", exact_yes_label(F.col("y")).alias("target")))


BINARIZE_TARGET_SQL = """
SELECT contact_id, CASE WHEN any_value(y) = 'yes' THEN 1 ELSE 0 END AS target
FROM bank_contacts GROUP BY contact_id
"""


def one_hot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop-first one-hot positions of every contact's text values, in long form."""
    raw = read_table(spark, base_dir, "bank_contacts").select("contact_id", *TEXT_COLUMNS)
    d = distinct_contacts(raw, TEXT_COLUMNS)
    table = fx.category_table(d, TEXT_COLUMNS)
    width = table.filter("position IS NOT NULL").count()
    long = d.select("contact_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("category")) for c in TEXT_COLUMNS
    ])).alias("s")).select("contact_id", "s.column", "s.category")
    return (join_small(long, table, ["column", "category"], "left")
            .select("contact_id", "column", "category", "position",
                    F.lit(width).cast("int").alias("width")))


def _one_hot_sql() -> str:
    unions = " UNION ALL ".join(
        f"SELECT contact_id, '{c}' AS col, {c} AS category FROM d" for c in TEXT_COLUMNS)
    order = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(TEXT_COLUMNS))
    return f"""
WITH d AS (SELECT contact_id, {', '.join(f'any_value({c}) AS {c}' for c in TEXT_COLUMNS)}
           FROM bank_contacts GROUP BY contact_id),
long AS ({unions}),
cats AS (SELECT DISTINCT col, category FROM long WHERE category IS NOT NULL),
ranked AS (SELECT col, category, CASE col {order} END AS ci,
                  row_number() OVER (PARTITION BY col ORDER BY category) - 1 AS r FROM cats),
kept AS (SELECT col, category, row_number() OVER (ORDER BY ci, r) - 1 AS position
         FROM ranked WHERE r > 0),
w AS (SELECT count(*) AS width FROM kept)
SELECT l.contact_id, l.col AS "column", l.category, CAST(k.position AS INTEGER) AS position,
       CAST(w.width AS INTEGER) AS width
FROM long l LEFT JOIN kept k ON l.col = k.col AND l.category = k.category CROSS JOIN w
"""


ONE_HOT_CATEGORIES_SQL = _one_hot_sql()


def preprocess_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardise the numeric columns, one-hot the text columns, pack one vector."""
    raw = read_table(spark, base_dir, "bank_contacts")
    # Three passes read the contacts, and copies need collapsing only once.
    d = distinct_contacts(raw, NUMERIC_COLUMNS + TEXT_COLUMNS + ["y"]).persist()
    d = d.withColumn("num", fx.assemble(NUMERIC_COLUMNS))
    st = fx.fit_moments(d, "num", len(NUMERIC_COLUMNS))
    table = fx.category_table(d, TEXT_COLUMNS)
    width = table.filter("position IS NOT NULL").count()
    d = fx.one_hot_positions(fx.standard_scale(d, "num", st["m"], st["sp"]), TEXT_COLUMNS, table, "hot")
    return d.select("contact_id", F.concat(F.col("num"), fx.dense_indicators("hot", width)).alias("features"),
                    exact_yes_label(F.col("y")).alias("label"))


def _preprocess_sql() -> str:
    scaled = ", ".join(f"(CAST(d.{c} AS DOUBLE) - s.{c}_m) / s.{c}_s" for c in NUMERIC_COLUMNS)
    moments = ", ".join(f"avg({c}) AS {c}_m, coalesce(nullif(stddev_pop({c}), 0), 1) AS {c}_s" for c in NUMERIC_COLUMNS)
    columns = ", ".join(f"any_value({c}) AS {c}" for c in [*NUMERIC_COLUMNS, "y"])
    return f"""
WITH d AS (SELECT contact_id, {columns} FROM bank_contacts GROUP BY contact_id),
s AS (SELECT {moments} FROM d),
hot AS (SELECT contact_id, any_value(width) AS width, list(position) FILTER (position IS NOT NULL) AS places
        FROM ({ONE_HOT_CATEGORIES_SQL}) GROUP BY contact_id)
SELECT contact_id, [{scaled}] || list_transform(range(width), lambda k: CASE WHEN list_contains(places, k) THEN 1.0 ELSE 0.0 END)
           ::DOUBLE[] AS features,
       CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS label
FROM d JOIN hot USING (contact_id) CROSS JOIN s
"""


PREPROCESS_TABLE_SQL = _preprocess_sql()


def split_stratified(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 80/20 split of distinct contacts with class quotas by largest remainder."""
    raw = read_table(spark, base_dir, "bank_contacts").select("contact_id", "y")
    d = distinct_contacts(raw, ["y"]).select("contact_id", exact_yes_label(F.col("y")).alias("label"))
    return stratified_split(d, "contact_id", "label", 0.2).select("contact_id", "label", "split")


def _stratified_sql(source: str, id_col: str, label_expr: str, tag: str, size: str) -> str:
    """Reference SQL for a stratified pick: ``size`` is the SQL for the total size t
    in terms of n; returns rows (id, label, picked)."""
    return f"""
WITH src AS ({source}),
d AS (SELECT {id_col} AS id, {label_expr} AS label FROM src),
c AS (SELECT label, count(*) AS n_c FROM d GROUP BY label),
t AS (SELECT sum(n_c) AS n, {size} AS t FROM c),
q0 AS (SELECT c.label, c.n_c, (t.t * c.n_c) // t.n AS q, (t.t * c.n_c) % t.n AS r, t.t FROM c, t),
q1 AS (SELECT *, row_number() OVER (ORDER BY r DESC, label) - 1 AS rr,
              t - sum(q) OVER () AS extra FROM q0),
quota AS (SELECT label, q + CASE WHEN rr < extra THEN 1 ELSE 0 END AS quota FROM q1),
ranked AS (SELECT d.*, row_number() OVER (PARTITION BY d.label ORDER BY {duck_u(tag, 'd.id')}, d.id) - 1 AS rk
           FROM d)
SELECT ranked.id, ranked.label, ranked.rk < quota.quota AS picked
FROM ranked JOIN quota USING (label)
"""


SPLIT_STRATIFIED_SQL = f"""
SELECT id AS contact_id, CAST(label AS INTEGER) AS label,
       CASE WHEN picked THEN 'test' ELSE 'train' END AS split
FROM ({_stratified_sql("SELECT contact_id, any_value(y) AS y FROM bank_contacts GROUP BY contact_id",
                       "contact_id", "CASE WHEN y = 'yes' THEN 1 ELSE 0 END", "split",
                       "CAST(ceil(sum(n_c) * 0.2) AS BIGINT)")})
"""


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight positives by n0 / n1 so both classes carry the same total weight."""
    raw = read_table(spark, base_dir, "bank_contacts").select("contact_id", "y")
    d, _ = ingest_contacts(raw)
    r = d.agg(F.count_if(F.col("target") == 0).alias("n0"),
              F.count_if(F.col("target") == 1).alias("n1")).first()
    if not r["n1"]:
        raise ValueError("class_weights: no positive rows")
    pos_weight = r["n0"] / r["n1"]
    return d.select("contact_id", F.col("target").alias("label"),
                    F.when(F.col("target") == 1, F.lit(pos_weight)).otherwise(F.lit(1.0)).alias("weight"))


CLASS_WEIGHTS_SQL = f"""
WITH d AS ({BANK_CONTACTS_INGEST_SQL}),
c AS (SELECT count(*) FILTER (WHERE target = 0) AS n0, count(*) FILTER (WHERE target = 1) AS n1 FROM d)
SELECT contact_id, target AS label,
       CASE WHEN target = 1 THEN CAST(n0 AS DOUBLE) / n1 ELSE 1.0 END AS weight
FROM d, c
"""


# ---------------------------------------------------------------- housing

def housing_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct census blocks with an 8-element feature vector; NaN becomes NULL."""
    raw = read_table(spark, base_dir, "housing_blocks")
    d = raw.groupBy("block_id").agg(*[F.any_value(c).alias(c) for c in HOUSING_FEATURES + ["med_house_value"]])
    return d.select("block_id", fx.assemble(HOUSING_FEATURES).alias("features"),
                    F.col("med_house_value").alias("target"))


def housing_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Census blocks as feature vectors with NULL as the one missing marker."""
    d = housing_features(spark, base_dir).withColumn("n_missing", fx.count_nulls(F.col("features")))
    write_parquet(d, out_dir, "housing_features")
    return d


def _housing_sql_features() -> str:
    cells = ", ".join(f"CASE WHEN isnan(any_value({c})) THEN NULL ELSE any_value({c}) END"
                      for c in HOUSING_FEATURES)
    return (f"SELECT block_id, [{cells}]::DOUBLE[] AS features, any_value(med_house_value) AS target "
            f"FROM housing_blocks GROUP BY block_id")


HOUSING_FEATURES_SQL = _housing_sql_features()

HOUSING_INGEST_SQL = f"""
SELECT block_id, features, target,
       CAST(len(list_filter(features, lambda x: x IS NULL)) AS INTEGER) AS n_missing
FROM ({HOUSING_FEATURES_SQL})
"""


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardise housing features by their own mean and population deviation."""
    d = housing_features(spark, base_dir)
    st = fx.fit_moments(d, "features", len(HOUSING_FEATURES))
    return fx.standard_scale(d, "features", st["m"], st["sp"]).select("block_id", "features")


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min-max scale housing features by their own observed bounds."""
    d = housing_features(spark, base_dir)
    st = fx.fit_moments(d, "features", len(HOUSING_FEATURES))
    return fx.minmax_scale(d, "features", st["lo"], st["hi"]).select("block_id", "features")


def mask_missing(spark: SparkSession, base_dir: str, p: float = 0.1) -> DataFrame:
    """Blank a keyed, nested share ``p`` of the housing cells."""
    d = housing_features(spark, base_dir)
    return fx.mask_cells(d, "block_id", "features", HOUSING_FEATURES, p).select(
        "block_id", "features", "n_masked")


def impute_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill missing housing cells with the feature's observed mean."""
    d = housing_features(spark, base_dir)
    st = fx.fit_moments(d, "features", len(HOUSING_FEATURES))
    fx._require_observed(HOUSING_FEATURES, st["n"])
    return fx.fill_missing(d, "features", st["m"]).select("block_id", "features")


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill missing housing cells with the feature's exact observed median."""
    d = housing_features(spark, base_dir)
    med = fx.exact_medians(d, "features", len(HOUSING_FEATURES))
    fx._require_observed(HOUSING_FEATURES, [m is not None for m in med])
    return fx.fill_missing(d, "features", med).select("block_id", "features")


def approx_median_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill missing housing cells with approximate medians from one bounded pass."""
    d = housing_features(spark, base_dir)
    med = fx.approx_medians(d, "features", len(HOUSING_FEATURES))
    fx._require_observed(HOUSING_FEATURES, [m is not None for m in med])
    return fx.fill_missing(d, "features", med).select("block_id", "features")


def _per_feature_sql(agg: str) -> str:
    return ", ".join(f"{agg.format(x=f'features[{i + 1}]')}" for i in range(len(HOUSING_FEATURES)))


STANDARD_SCALE_SQL = f"""
WITH d AS ({HOUSING_FEATURES_SQL}),
s AS (SELECT [{_per_feature_sql('avg({x})')}] AS m,
             [{_per_feature_sql('coalesce(nullif(stddev_pop({x}), 0), 1)')}] AS sd FROM d)
SELECT block_id, list_transform(features, lambda x, i: (x - m[i]) / sd[i]) AS features FROM d, s
"""

MINMAX_SCALE_SQL = f"""
WITH d AS ({HOUSING_FEATURES_SQL}),
s AS (SELECT [{_per_feature_sql('min({x})')}] AS lo,
             [{_per_feature_sql('coalesce(nullif(max({x}) - min({x}), 0), 1)')}] AS r FROM d)
SELECT block_id, list_transform(features, lambda x, i: (x - lo[i]) / r[i]) AS features FROM d, s
"""

IMPUTE_MEAN_SQL = f"""
WITH d AS ({HOUSING_FEATURES_SQL}),
s AS (SELECT [{_per_feature_sql('avg({x})')}] AS m FROM d)
SELECT block_id, list_transform(features, lambda x, i: coalesce(x, m[i])) AS features FROM d, s
"""

IMPUTE_MEDIAN_SQL = f"""
WITH d AS ({HOUSING_FEATURES_SQL}),
s AS (SELECT [{_per_feature_sql('median({x})')}] AS m FROM d)
SELECT block_id, list_transform(features, lambda x, i: coalesce(x, m[i])) AS features FROM d, s
"""

MASK_MISSING_SQL = f"""
WITH d AS ({HOUSING_FEATURES_SQL}),
names AS (SELECT {repr(HOUSING_FEATURES).replace('"', "'")} AS nm)
SELECT block_id,
       list_transform(features, lambda x, i: CASE WHEN {duck_u('mask', 'block_id', 'nm[i]')} < 0.1
                                            THEN NULL ELSE x END) AS features,
       CAST(len(list_filter(list_transform(features, lambda x, i: x IS NOT NULL AND
            {duck_u('mask', 'block_id', 'nm[i]')} < 0.1), lambda b: b)) AS INTEGER) AS n_masked
FROM d, names
"""


# ---------------------------------------------------------------- specimens

def specimen_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Usable distinct specimens and the label dictionary (species_key -> label)."""
    raw = read_table(spark, base_dir, "specimens")
    d = (raw.groupBy("specimen_id").agg(*[F.any_value(c).alias(c) for c in SPECIMEN_FEATURES + ["species"]])
         .filter(F.col("species").isNotNull())
         .filter(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in SPECIMEN_FEATURES))
         .withColumn("species_key", F.lower(strip_ws(F.col("species")))))
    keys = d.select("species_key").distinct()
    # Label ids follow code-point order of the few distinct class names.
    labels = keys.withColumn("label", (F.row_number().over(
        Window.orderBy("species_key")) - 1).cast("int"))
    rows = (join_small(d, labels, "species_key")
            .select("specimen_id", fx.assemble(SPECIMEN_FEATURES).alias("features"), "label", "species_key"))
    return rows, labels


def specimens_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled specimen feature vectors with string labels numbered alphabetically."""
    rows, labels = specimen_rows(spark, base_dir)
    write_parquet(rows, out_dir, "specimens_features")
    write_parquet(labels, out_dir, "species_labels")
    return rows


SPECIMENS_INGEST_SQL = f"""
WITH d AS (SELECT specimen_id, {', '.join(f'any_value({c}) AS {c}' for c in SPECIMEN_FEATURES)},
                  any_value(species) AS species FROM specimens GROUP BY specimen_id),
u AS (SELECT *, lower(trim(species)) AS species_key FROM d
      WHERE species IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL AND NOT isnan({c})' for c in SPECIMEN_FEATURES)}),
l AS (SELECT species_key, CAST(row_number() OVER (ORDER BY species_key) - 1 AS INTEGER) AS label
      FROM (SELECT DISTINCT species_key FROM u))
SELECT specimen_id, [{', '.join(SPECIMEN_FEATURES)}]::DOUBLE[] AS features, label, species_key
FROM u JOIN l USING (species_key)
"""


def one_hot_labels(spark: SparkSession, base_dir: str, on_value: float = 1.75) -> DataFrame:
    """Class labels as dense target vectors with ``on_value`` at the label's position, for squared-error fits."""
    rows, labels = specimen_rows(spark, base_dir)
    places = F.sequence(F.lit(0), F.lit(max(labels.count(), 1) - 1))
    return rows.select("specimen_id", "label", F.transform(
        places, lambda k: F.when(k == F.col("label"), F.lit(on_value)).otherwise(F.lit(0.0))).alias("target"))


ONE_HOT_LABELS_SQL = f"""
WITH rows AS ({SPECIMENS_INGEST_SQL})
SELECT specimen_id, label, list_transform(range((SELECT max(label) + 1 FROM rows)),
                                          lambda k: CASE WHEN k = label THEN 1.75 ELSE 0 END)::DOUBLE[] AS target
FROM rows
"""


# ---------------------------------------------------------------- leak-free training table

LEAKFREE_COLUMNS = ["duration", "euribor3m"]


def leakfree_training_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split contacts by class, mask, then impute and scale with train-only statistics.

    Returns one profile row per (split, label): row count, imputed cells and the
    means of the scaled columns.  With ``out_dir`` it also writes the encoded
    train and test tables and the fitted statistics.
    """
    raw = read_table(spark, base_dir, "bank_contacts")
    clean, _ = ingest_contacts(raw.select("contact_id", "y", *LEAKFREE_COLUMNS))
    d = clean.select("contact_id", F.col("target").alias("label"), *LEAKFREE_COLUMNS)
    d = stratified_split(d, "contact_id", "label", 0.2)
    d = d.withColumn("x", fx.assemble(LEAKFREE_COLUMNS))
    d = fx.mask_cells(d, "contact_id", "x", LEAKFREE_COLUMNS, 0.1, count_col=None)
    d = d.withColumn("n_missing", fx.count_nulls(F.col("x"))).persist()
    train = d.filter(F.col("split") == "train")
    st = fx.fit_moments(train, "x", len(LEAKFREE_COLUMNS))
    fx._require_observed(LEAKFREE_COLUMNS, st["n"])
    n_train = train.count()
    # Filling with the mean keeps the mean; the population deviation of the
    # filled column shrinks by sqrt(observed / all rows).
    sd_filled = [None if sp is None else sp * (n / n_train) ** 0.5 for sp, n in zip(st["sp"], st["n"])]
    enc = fx.standard_scale(fx.fill_missing(d, "x", st["m"]), "x", st["m"], sd_filled)
    if out_dir:
        stats = fx.stats_frame(spark, LEAKFREE_COLUMNS, mean=st["m"],
                               sd=[1.0 if not s else s for s in sd_filled],
                               n_observed=[float(n) for n in st["n"]])
        write_parquet(stats, out_dir, "fitted_statistics")
        write_parquet(enc.filter("split = 'train'"), out_dir, "train")
        write_parquet(enc.filter("split = 'test'"), out_dir, "test")
    return (enc.groupBy("split", "label")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("n_missing").cast("bigint").alias("n_imputed"),
                 F.avg(F.col("x")[0]).alias("mean_duration"), F.avg(F.col("x")[1]).alias("mean_euribor3m")))


LEAKFREE_TRAINING_TABLE_SQL = f"""
WITH c AS ({BANK_CONTACTS_INGEST_SQL}),
raw AS (SELECT contact_id, any_value(duration) AS duration, any_value(euribor3m) AS euribor3m
        FROM bank_contacts GROUP BY contact_id),
s AS ({_stratified_sql(BANK_CONTACTS_INGEST_SQL, "contact_id", "target", "split",
                       "CAST(ceil(sum(n_c) * 0.2) AS BIGINT)")}),
m AS (SELECT s.id AS contact_id, s.label, CASE WHEN s.picked THEN 'test' ELSE 'train' END AS split,
             CASE WHEN {duck_u('mask', 's.id', "'duration'")} < 0.1 THEN NULL
                  ELSE CAST(raw.duration AS DOUBLE) END AS duration,
             CASE WHEN {duck_u('mask', 's.id', "'euribor3m'")} < 0.1 OR isnan(raw.euribor3m) THEN NULL
                  ELSE raw.euribor3m END AS euribor3m
      FROM s JOIN raw ON raw.contact_id = s.id),
f AS (SELECT avg(duration) AS md, avg(euribor3m) AS me FROM m WHERE split = 'train'),
filled AS (SELECT m.*, coalesce(duration, md) AS fd, coalesce(euribor3m, me) AS fe,
                  (duration IS NULL)::INT + (euribor3m IS NULL)::INT AS nm FROM m, f),
sd AS (SELECT coalesce(nullif(stddev_pop(fd), 0), 1) AS sdd, coalesce(nullif(stddev_pop(fe), 0), 1) AS sde
       FROM filled WHERE split = 'train')
SELECT split, CAST(label AS INTEGER) AS label, count(*) AS n_rows, CAST(sum(nm) AS BIGINT) AS n_imputed,
       avg((fd - md) / sdd) AS mean_duration, avg((fe - me) / sde) AS mean_euribor3m
FROM filled, f, sd GROUP BY split, label
"""
