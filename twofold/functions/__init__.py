"""Column expressions composed of Spark built-in functions. None of them triggers a job."""
