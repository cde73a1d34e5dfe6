"""Writers for the stores the jobs append to: pages, events, labels and reports."""
