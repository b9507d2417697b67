"""Readers and writers for the job API, raw store, lake, mart and state tables."""
