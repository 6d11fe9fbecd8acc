"""DataFrame -> DataFrame building blocks of the season jobs."""
