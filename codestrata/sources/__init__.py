"""Readers and writers for raw exports, their text formats, staged extracts and the warehouse."""
