"""The bronze layer: building, maintaining and validating the table of in-scope flights."""
