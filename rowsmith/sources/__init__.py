"""Readers and writers: CSV, workbooks, JDBC and parquet table stores."""
