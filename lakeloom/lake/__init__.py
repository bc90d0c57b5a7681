"""Data lake storage: the directory layout of each layer, the ledgers and the catalog tables."""
