"""Readers and writers: the message feed, CSV line files, history exports, fact tables."""
