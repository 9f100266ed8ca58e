"""Structured Streaming jobs over the crime register as it arrives."""
