"""Readers for the raw exports: mail, labels, listings, calendars, feeds and page stores."""
