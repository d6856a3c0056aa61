"""Reading and writing tables: Parquet trees, CSV text, snapshots and exports."""
