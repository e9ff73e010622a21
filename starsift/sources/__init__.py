"""Readers and writers: input tables, raw files, topics, the review store and exports."""
