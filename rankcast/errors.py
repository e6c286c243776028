"""Custom exceptions raised by rankcast."""


class RankcastError(Exception):
    """Base class for all rankcast exceptions."""


class InputError(RankcastError, ValueError):
    """Raised when an input is missing, unreadable or empty, or lacks a required column."""


class NotFittedError(RankcastError, RuntimeError):
    """Raised when a model is used before it has been fitted."""


class StageError(RankcastError, RuntimeError):
    """Raised when a job stage fails. The message includes the stage name and the cause."""
