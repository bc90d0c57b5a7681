"""Writers for lake layers, tables, and external files, APIs and databases."""
