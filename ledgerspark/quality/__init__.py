"""Data quality: checks, profiling, quarantine and reconciliation."""
