"""CRM jobs for hospitals, contacts and sales rep activities."""
