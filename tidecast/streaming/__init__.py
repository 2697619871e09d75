"""Incremental jobs over effort files as they arrive."""
