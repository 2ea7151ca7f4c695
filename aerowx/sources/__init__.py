"""Readers and writers: source tables, text exports, typed CSV, and the folder warehouse."""
