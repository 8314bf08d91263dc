"""Sources and sinks: raw-input readers, schemas, JDBC and warehouse storage."""
