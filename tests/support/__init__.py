"""Test tables, result comparison helpers, and unoptimized pure-Python reference implementations of the jobs."""
