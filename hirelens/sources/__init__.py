"""Sources: Parquet posting tables and folders of CSV exports."""
