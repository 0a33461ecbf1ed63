"""Batch jobs that read and write folders. Each is safe to rerun after an interruption."""
