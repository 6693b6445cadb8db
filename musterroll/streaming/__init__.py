"""Structured Streaming jobs that process HR files as they arrive and resume from checkpoints on restart."""
