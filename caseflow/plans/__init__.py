"""The jobs: integration of the source into the master, the mart, the star and reports."""
