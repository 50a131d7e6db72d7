"""Readers and writers for input tables, landed CSV and JSON files, and the tables that jobs maintain."""
