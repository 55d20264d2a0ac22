"""DataFrame -> DataFrame operators of the load, report, dashboard and model jobs."""
