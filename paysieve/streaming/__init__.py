"""Structured Streaming jobs. Each takes message streams and a folder, and resumes from that folder."""
