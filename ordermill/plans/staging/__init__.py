"""Jobs that turn raw feeds and CSV exports into the published order table."""
