"""Batch jobs that write tables, models or reports. Each can be rerun after an interruption."""
