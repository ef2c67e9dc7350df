"""Reusable DataFrame operators the named jobs are composed from."""
