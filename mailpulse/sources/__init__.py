"""Readers of the stored tables and landed poll responses, and table writers."""
