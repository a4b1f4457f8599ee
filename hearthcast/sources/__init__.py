"""Readers and writers: input tables, raw files, the data lake and the shared work folder."""
