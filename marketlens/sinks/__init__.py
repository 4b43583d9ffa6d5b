"""Writers: landing folders, the current-snapshot table and the history."""
