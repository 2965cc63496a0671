"""Jobs that read the stored tables and return one result DataFrame each."""
