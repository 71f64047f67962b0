"""Column expressions shared by the sources, operators and jobs."""
