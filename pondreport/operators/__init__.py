"""DataFrame -> DataFrame operators of the report and the jobs around it."""
