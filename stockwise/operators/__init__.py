"""DataFrame -> DataFrame operators over a whole catalogue at once."""
