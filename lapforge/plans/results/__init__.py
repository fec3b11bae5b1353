"""Transformations of the stored results tables: cleaning, the training table, audits, reports and ratings."""
