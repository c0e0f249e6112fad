"""epochwise: training-data preparation and model-evaluation jobs on Spark DataFrames.

Operators are plain ``DataFrame -> DataFrame`` functions built from Spark SQL
expressions, so Catalyst can push filters into scans, prune columns and plan
shuffles.  Random choices are keyed hashes of row ids (see
:mod:`epochwise.functions.keyed`), so every split, batch and augmentation is
reproducible and independent of partitioning.
"""

__version__ = "0.1.0"
