"""Readers and writers for loan files, tables, saved models and exports."""
