"""Warn when an iterative fit reaches its iteration limit without converging."""

import warnings


class ConvergenceWarning(RuntimeWarning):
    """A fit hit its iteration limit, so its result may be inaccurate. A warnings filter can make this an error."""


def warn_not_converged(model_name: str, iterations: int) -> None:
    warnings.warn(
        f"{model_name} had not settled after {iterations} passes",
        ConvergenceWarning,
        stacklevel=3,
    )
