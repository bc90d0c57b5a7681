"""Feeds ingested from the paginated CRM and call centre APIs."""
