"""DataFrame -> DataFrame building blocks of the screening workload."""
