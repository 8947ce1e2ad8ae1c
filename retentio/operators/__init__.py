"""Table operators: pure ``DataFrame -> DataFrame`` functions with keyword parameters."""
