"""Spark ML: shared preprocessor, the three rating models, evaluation and scoring."""
