"""Models fitted on Spark. Results are deterministic regardless of input partitioning."""
