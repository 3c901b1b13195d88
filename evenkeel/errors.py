"""User-facing exceptions."""


class SettingsError(ValueError):
    """A setting or mode is unknown or out of range."""


class NoUsableInputError(ValueError):
    """The input contains no data that the job can process."""


class ValidationError(RuntimeError):
    """A result failed a validation check before being published."""
