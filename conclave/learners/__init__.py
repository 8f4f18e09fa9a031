"""Base learners and the common interface that makes them usable in any ensemble."""
