"""Exceptions that callers are expected to handle."""


class ListPanelError(Exception):
    """Base class for all listpanel exceptions."""


class DeliveryRefused(ListPanelError):
    """A delivery is incomplete, corrupt or backdated. Persisted state is left unchanged."""


class MissingState(ListPanelError):
    """A persisted table required by the job does not exist."""


class UnknownSeries(ListPanelError, ValueError):
    """A series was requested for an unknown country or an unsupported metric."""


class StateConflict(ListPanelError):
    """Publishing would supersede state that this job has not read."""
