"""DataFrame operators: history reduction, point placement, change flags, spatial joins."""
