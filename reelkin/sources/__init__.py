"""Readers and writers for typed tables, text formats, versioned tables and scratch space."""
