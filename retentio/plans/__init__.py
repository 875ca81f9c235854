"""Whole jobs built from the operators; every job in ``jobs`` takes a session and a tables folder."""
