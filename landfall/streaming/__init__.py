"""Structured Streaming forms of the job: the stateful join and the continuous pipeline."""
