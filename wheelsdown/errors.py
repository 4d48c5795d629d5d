"""Exception types that callers can catch individually."""


class DataError(ValueError):
    """Raised when the input data is invalid for the requested operation."""


class MissingColumnsError(DataError):
    def __init__(self, source_name: str, columns: list[str]):
        self.columns = sorted(columns)
        super().__init__(f"{source_name} lacks the columns {self.columns}")
