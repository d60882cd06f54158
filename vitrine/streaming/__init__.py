"""Structured Streaming jobs. Each returns an unstarted writer; the caller picks the trigger."""
