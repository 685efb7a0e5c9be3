"""DataFrame-to-DataFrame operators of the detection workload."""
