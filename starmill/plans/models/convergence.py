"""Iteration limit and convergence check for fits that should normally stop on tolerance."""

import warnings

MAX_ITERATIONS = 1000


class ConvergenceWarning(UserWarning):
    """Issued when a fit reaches its iteration limit before converging."""


def warn_if_not_converged(iterations: int, max_iterations: int) -> None:
    """Issue a ``ConvergenceWarning`` if a fit reached its iteration limit."""
    if iterations >= max_iterations:
        warnings.warn(
            f"the fit had not converged after {max_iterations} iterations",
            ConvergenceWarning,
            3,
        )
