"""Readers for the input tables, the REST page replay and the landed raw zone."""

from prlens.sources.tables import (
    read_api_pages,
    read_raw_prs,
    read_registry,
    read_saved_views,
    read_table,
)

__all__ = ["read_api_pages", "read_raw_prs", "read_registry", "read_saved_views", "read_table"]
