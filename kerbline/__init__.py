"""Road crash, holiday and weather analytics on Apache Spark."""
