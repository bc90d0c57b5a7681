"""Ingestion jobs for partner files: sales flows, stock, equipment, members, hospitals, reading logs, CRM extracts."""
