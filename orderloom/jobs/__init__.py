"""Batch jobs that change stored tables or export from them."""
