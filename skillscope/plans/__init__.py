"""The jobs of the observatory, one module per source plus the summary and the reports."""
