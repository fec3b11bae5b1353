"""Laps, car telemetry and weather from the timing feed."""
