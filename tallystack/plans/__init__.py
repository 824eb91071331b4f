"""Plans: the layer builds, stored runs, incremental merges and the jobs
that read the raw tables and return one result each."""
