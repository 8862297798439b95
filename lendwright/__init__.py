"""Credit-risk analytics for small-business loan portfolios, built on PySpark."""

from lendwright.policy import Policy
from lendwright.session import build_session

__all__ = ["Policy", "build_session"]
