"""Lake storage: table schemas, keyed writes to Parquet and incremental load watermarks."""
