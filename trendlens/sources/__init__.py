"""Readers and writers for the stored tables and report files."""
