"""Sinks: export files, delivery, reports and checkpoint snapshots."""
