"""Readers and writers: source tables, day-wide sheets, the actuals feed, sinks and stores."""
