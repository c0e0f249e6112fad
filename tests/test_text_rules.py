"""Literal cases for tokenising and label parsing."""

from __future__ import annotations

from pyspark.sql import functions as F

from epochwise.functions.text import tokenize
from epochwise.operators.text import LABEL_PATTERN


def test_unicode_white_space_is_no_token(spark):
    text = "One\u00a0two\u3000three!\u2028four\u0085 5\u000b"
    row = spark.createDataFrame([(text,)], "t string").select(tokenize(F.col("t")).alias("t")).first()
    assert row["t"] == ["one", "two", "three", "!", "four", "5"]


def test_label_may_not_end_in_a_line_break(spark):
    rows = spark.createDataFrame([("1",), ("1\n",), ("-1",), ("1.0",)], "t string")
    assert [r[0] for r in rows.select(F.col("t").rlike(LABEL_PATTERN)).collect()] == [True, False, True, False]
