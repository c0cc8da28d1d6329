"""Sources and sinks: table sets, CSV ingest, verified snapshots and fingerprints."""

from emporium.sources.tables import (MissingInputError, read_event_messages, read_raw_tables,
                                     read_table, require_raw_columns)

__all__ = ["MissingInputError", "read_event_messages", "read_raw_tables", "read_table",
           "require_raw_columns"]
