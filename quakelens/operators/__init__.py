"""DataFrame operators: cleaning, profiling, features, models and joins."""
