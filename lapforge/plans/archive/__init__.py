"""Exploratory analysis of the typed archive of historical results."""
