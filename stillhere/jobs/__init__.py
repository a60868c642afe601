"""Scheduled batch jobs. Each reads a source, applies operators and updates a store. All are safe to rerun."""
