"""Readers of the raw inputs (feed documents, override and weight lines, CSV and JSON files) and of the stored tables."""
