"""Batch jobs. Each reads its inputs, writes to the warehouse, and is safe to rerun."""
