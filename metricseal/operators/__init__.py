"""DataFrame operators: modelling, governed metrics, golden values, checks, gates."""
