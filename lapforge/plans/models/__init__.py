"""Spark ML models trained on the training table, laps and session features."""
