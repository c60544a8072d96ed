"""Batch jobs. Each writes to a workspace and can be restarted after an interruption."""
