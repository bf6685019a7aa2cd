"""DataFrame-to-DataFrame operators of the BOM jobs."""
