"""Jobs that apply incremental loads to stored tables."""
