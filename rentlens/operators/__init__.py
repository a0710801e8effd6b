"""Reusable DataFrame operators the housing jobs are built from."""
