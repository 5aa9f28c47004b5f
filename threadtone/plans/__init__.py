"""End-to-end jobs that load landed responses into the star schema."""
