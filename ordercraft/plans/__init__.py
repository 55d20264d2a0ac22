"""End-to-end jobs: the load job, the model job and the whole refresh."""
