"""DataFrame operators: crosswalk, aliases, harmonisation, measures, marts and checks."""
