"""Warehouse tables for dashboards and later runs: upserts, a star schema and aggregates."""
