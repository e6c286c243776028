"""Clean contest results, derive features, train tree ensembles and rank candidates on Spark."""

__version__ = "0.1.0"
