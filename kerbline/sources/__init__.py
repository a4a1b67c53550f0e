"""Read, ingest and write data on any file system that Spark can access."""
