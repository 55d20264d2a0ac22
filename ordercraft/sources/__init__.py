"""Readers and writers: CSV landing files, Parquet zones and JDBC warehouses."""
