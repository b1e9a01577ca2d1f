"""Customer jobs: the customer table, segments, cohorts, engagement and identities."""
