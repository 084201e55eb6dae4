"""Warehouse lifecycle, ETL entry points and runnable jobs."""
