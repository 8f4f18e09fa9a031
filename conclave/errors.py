"""Errors that callers are expected to handle."""

import warnings


class InvalidData(ValueError):
    """The input data does not meet an operator's requirements."""


class FitError(ValueError):
    """The input data is well formed, but this learner cannot be fitted on it."""


class ConvergenceWarning(UserWarning):
    """Fitting reached a limit before converging. The model is usable, but is not the requested optimum."""


def require_choice(name: str, value: object, choices) -> None:
    """Raise ``ValueError`` if ``value`` is not in ``choices``, instead of silently falling back to a default."""
    if value not in choices:
        raise ValueError(
            f"unknown {name} {value!r}; choose one of {', '.join(map(repr, choices))}"
        )


def require_positive(**settings: float) -> None:
    for name, value in settings.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, got {value!r}")


def warn_unconverged(description: str, converged) -> None:
    if unconverged_count := len(converged) - sum(converged):
        warnings.warn(
            f"{unconverged_count} of {len(converged)} {description} stopped short of their tolerance",
            ConvergenceWarning,
            3,
        )
