"""Readers for landed responses, message logs and the feed's stored tables."""
