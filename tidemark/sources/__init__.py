"""Raw-table schemas, bar ingest, macro and payload parsing, and table sinks."""
