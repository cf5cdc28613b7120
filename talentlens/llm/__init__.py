"""Operators for preparing language-model training data: filtering, deduplication, mixing,
tokenising, searching, archiving and scoring of large text collections."""
