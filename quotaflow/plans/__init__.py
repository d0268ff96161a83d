"""Composed jobs: the rebuild, maintenance runs, publishing and the ready-to-run query jobs."""
