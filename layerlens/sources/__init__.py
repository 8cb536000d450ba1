"""Readers and writers: project tables, CSV export lines, image files and lake layers."""
