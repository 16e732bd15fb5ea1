"""Readers of raw sheet and CSV rows, and writers of tables and reports."""
