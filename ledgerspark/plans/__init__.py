"""The refresh pipeline: ingest Bronze, clean Silver, run the quality gate, build and test Gold."""
