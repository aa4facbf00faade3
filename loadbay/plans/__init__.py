"""Batch jobs that read source files or tables and write tables, staged files and reports."""
