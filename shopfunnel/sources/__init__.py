"""Sources and sinks: declared schemas, shard readers, ingest with quarantine, JSON sink."""
