"""Readers and writers for input tables, date-partitioned snapshots, warehouse tables and databases."""
