"""DataFrame -> DataFrame operators over sales rows."""
