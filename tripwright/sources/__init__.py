"""Reading landed inputs and writing warehouse tables (Parquet, path based)."""
