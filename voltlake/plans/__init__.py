"""End-to-end jobs: the nightly refresh, the health job and table-folder runs."""
