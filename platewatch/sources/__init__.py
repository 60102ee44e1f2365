"""Readers and writers: input tables, API pages, NDJSON, CSV, manifests and warehouse tables."""
