"""Readers for declared tables and CSV directory trees, and shared file system utilities."""
