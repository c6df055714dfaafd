"""Pure ``DataFrame -> DataFrame`` operators over the match tables."""
