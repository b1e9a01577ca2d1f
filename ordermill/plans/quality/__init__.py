"""Jobs that check, reconcile and monitor the data."""
