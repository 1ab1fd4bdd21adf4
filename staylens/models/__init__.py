"""Distributed model training, tuning, evaluation and scoring with pyspark.ml."""
