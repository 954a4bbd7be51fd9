"""Output sinks: the report archive, the lease store, keyed tables and batch logs."""
