"""Readers and writers of the message log, capture files and the serving table."""
