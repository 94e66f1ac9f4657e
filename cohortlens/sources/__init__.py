"""Data sources: input tables, raw records, site exports and JSON deliveries."""
