"""Multi-step jobs. Each writes its data before updating its ledger, so it can be rerun after an interruption."""
