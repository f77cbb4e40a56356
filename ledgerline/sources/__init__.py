"""Readers and writers: warehouse tables, raw extract lines, CSV files."""
