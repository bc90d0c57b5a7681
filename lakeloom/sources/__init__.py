"""Readers for drop folders, file formats, databases, paginated APIs and stored loads."""
