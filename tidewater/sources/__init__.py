"""Sources and sinks: stored tables, the customer topic and fetched API responses."""
