"""Reusable DataFrame operators: current rows, merges, windows and checks."""
