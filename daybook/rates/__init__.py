"""Exchange rates: daily snapshots, conversion to USD and rate quality checks."""
