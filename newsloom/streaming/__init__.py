"""Structured Streaming jobs that read from landing directories. All can be stopped and restarted at any point."""
