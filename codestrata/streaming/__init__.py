"""Structured Streaming jobs that incrementally update warehouse tables as export files arrive."""
