"""Readers and writers: table folders, ZIP archives, listing pages, CSV hand-offs."""

from balancete.sources.tables import TableFolder

__all__ = ["TableFolder"]
