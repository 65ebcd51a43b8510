from tests.conftest import scratch, spark  # the same fixtures, for a folder that is run on its own

__all__ = ["scratch", "spark"]
