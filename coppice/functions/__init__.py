"""Column expressions using only built-in Spark functions. Wide expressions use SQL strings for faster planning."""
