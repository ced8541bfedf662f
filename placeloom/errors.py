"""Exception types that callers can handle separately."""


class PlaceloomError(Exception):
    """Base class for job failures caused by arguments or data."""


class BrandSelectionError(PlaceloomError, ValueError):
    """A brand selection is empty, has the wrong type, or contains an unknown brand."""


class NothingLoadedError(PlaceloomError):
    """The selected brands' files contain no valid records."""


class DatasetsOutOfSyncError(PlaceloomError):
    """The public and sensitive datasets have different row counts for a brand."""


class IncompleteRewriteError(PlaceloomError):
    """A dataset write was interrupted and must be completed or cleaned up."""


class MixedLayoutError(PlaceloomError):
    """A job tried to write to a dataset populated by a different job type."""
