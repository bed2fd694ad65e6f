"""General DataFrame -> DataFrame operators used by the analytics jobs."""
