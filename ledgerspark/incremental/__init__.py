"""Incremental processing of successive extracts: diffs, merges and change history."""
