"""Reusable DataFrame operators: newest-wins kept tables and exploding computed arrays."""
