"""Jobs with side effects: stored tables, watermarks, run logs and refreshes."""
