"""Structured Streaming versions of the batch jobs.

Each job monitors a landing folder and returns its running query. Without an ``interval`` it
processes the available files and stops. When restarted with the same output folder, it resumes
without data loss or duplicates. No job uses a watermark, so no record is dropped for being late.
"""
