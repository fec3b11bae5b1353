"""Readers and writers. Every reader takes an explicit schema, so output columns never depend on the data."""
