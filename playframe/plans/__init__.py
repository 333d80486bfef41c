"""DataFrame transformations that build the schedule, charting and participation tables."""
