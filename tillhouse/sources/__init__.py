"""Readers and writers for input tables, layers, marts, documents and report files."""
