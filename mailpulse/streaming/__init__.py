"""Structured Streaming jobs over a landing folder of poll responses.

Poll responses land as files (one or more rows of ``poll_id, file_name,
landed_at, body``).  The stream readers take them in file order; every job
keeps its progress in a checkpoint, and each micro-batch writes its output
under its batch id, so a replayed batch rewrites the same result.
"""
