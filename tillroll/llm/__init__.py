"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator over plain DataFrames; ``jobs`` has one
function per job, ``(spark, data_dir) -> DataFrame``. Nothing else in the
library imports this package.
"""
