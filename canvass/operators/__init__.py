"""DataFrame -> DataFrame operators of the lead workload."""
