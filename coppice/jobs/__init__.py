"""Batch jobs. Each writes its tables to the given ``output`` directory and returns its main result."""
