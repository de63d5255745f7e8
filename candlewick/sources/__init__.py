"""Readers and writers: tables, broker messages, history files, listing pages."""
