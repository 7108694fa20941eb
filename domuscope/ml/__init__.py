"""Scaling, clustering and regression stages for use in a ``pyspark.ml.Pipeline``."""
