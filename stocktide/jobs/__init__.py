"""Batch jobs. Each reads its sources, updates a target atomically, and reports the result."""
