"""Sources: landed page tables and the scans that turn payloads into rows."""

from marketlens.sources.landed import (
    API_SOURCE,
    HTML_SOURCE,
    LandedTables,
    cap_pages,
    counting_landings,
    dedupe_landed_pages,
    ingest_landed_pages,
    page_manifest,
    read_table,
)

__all__ = [
    "API_SOURCE",
    "HTML_SOURCE",
    "LandedTables",
    "cap_pages",
    "counting_landings",
    "dedupe_landed_pages",
    "ingest_landed_pages",
    "page_manifest",
    "read_table",
]
