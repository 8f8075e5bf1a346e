"""Typed readers for the workload's raw tables (parquet and headerless CSV)."""
