"""DataFrame operators: validation, loading, reports and profiles."""
