"""Sales jobs: reconciliation between the current and legacy systems, and periodic reports."""
