"""Structured Streaming jobs over reviews and dump files, with upserted output tables."""
