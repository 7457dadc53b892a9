"""Exceptions raised by recordlake jobs."""


class SchemaError(ValueError):
    """Columns or types do not match the declared schema."""


class AuditError(RuntimeError):
    """A result violates an invariant, such as key uniqueness."""


class UnfinishedZoneError(RuntimeError):
    """No stage has finished writing the requested zone."""


class StaleZoneError(UnfinishedZoneError):
    """The requested zone's input has been rewritten since its stage ran."""
