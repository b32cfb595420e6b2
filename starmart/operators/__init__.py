"""Table-level operators: each is a ``DataFrame -> DataFrame`` function."""
