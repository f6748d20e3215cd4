"""Staging models, marts, analytics queries and the daily jobs built from them."""
