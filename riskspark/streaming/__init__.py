"""Structured Streaming versions of the jobs that must stay current as data arrives."""
