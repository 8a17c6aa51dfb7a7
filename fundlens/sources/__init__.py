"""Readers of landed responses and stored tables, and the versioned table store."""
