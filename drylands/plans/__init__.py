"""Jobs: each reads the project tables from a folder and returns (and, where
the job's purpose is a stored table, writes) its result."""
