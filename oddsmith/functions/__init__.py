"""Column expressions and small array helpers. Nothing here reads data or starts a job."""
