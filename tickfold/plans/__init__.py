"""Batch reports on feed health and market activity."""
