"""DataFrame operators that support the learners: validation, encoding, scaling, splitting, sampling and metrics."""
