"""Scans, stages and sinks: table readers, file stages, CSV, Avro and bookmarks."""
