"""Charts and reports on songs, listeners and sessions."""
