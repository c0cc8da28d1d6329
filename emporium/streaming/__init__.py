"""Order events: canonical encoding and ids, validation, publishing and the stream ingest."""
