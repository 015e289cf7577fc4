"""Analyze call allocation against revenue by rank and rep, and recommend reallocations."""
