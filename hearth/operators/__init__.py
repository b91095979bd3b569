"""Reusable DataFrame -> DataFrame building blocks of the housing jobs."""
