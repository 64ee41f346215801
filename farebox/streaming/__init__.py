"""Structured Streaming jobs: each resumes from its checkpoint without data loss or duplicates."""
