"""Output sinks: date-partitioned tables, upsert tables, logs, the rate archive and exports."""
