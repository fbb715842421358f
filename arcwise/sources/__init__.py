"""Readers and writers for graphs, benchmark tables and result files."""
