"""Batch jobs that execute plans, then validate and write the results. All are safe to rerun."""
