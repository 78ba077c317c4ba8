"""Readers and writers: stored tables, the channel manifest, media scans, the clip table and exports."""
