"""Star schema table definitions, loading, maintenance and audits."""
