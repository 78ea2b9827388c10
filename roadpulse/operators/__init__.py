"""Reusable lazy DataFrame operators: filters, sessions, runs, set operations, graphs."""
