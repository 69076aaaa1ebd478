"""Column expressions shared by the jobs (all native Spark expressions)."""
