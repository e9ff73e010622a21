"""Structured Streaming: the review consumer, live monitors and streamed score updates."""
