"""Readers and writers of stage tables, image folders and packed files."""
