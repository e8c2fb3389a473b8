"""Incremental runs: streaming ingest, streaming labels and versioned cluster state."""
