"""Multi-step plans: builds, merges, refreshes, and the runnable jobs over an export folder."""
