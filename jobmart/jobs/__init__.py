"""Batch entry points for a scheduler. Each reads one layer, writes the next and is safe to rerun."""
