"""Readers and writers: the raw tables, listing pages, ZIP archives and exports."""
