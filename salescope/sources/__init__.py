"""Reading inputs and writing tables: the file store, ingest and clustered layout."""
